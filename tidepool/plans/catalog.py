"""Every named job of the package, by name."""

from __future__ import annotations

from tidepool.plans import (
    audits,
    density,
    diversity,
    exports,
    history,
    landing,
    quality,
    reconcile,
    refresh,
    reports,
    species,
)

JOBS = {
    # density pipeline
    "ca_observations": density.ca_observations,
    "kelp_transect_density": density.kelp_transect_density,
    "kelp_transect_absences": density.kelp_transect_absences,
    "ca_site_registry": density.ca_site_registry,
    "ca_region_assignment": density.ca_region_assignment,
    "kelp_site_year_mart": density.kelp_site_year_mart,
    "kelp_transect_occupancy": density.kelp_transect_occupancy,
    "density_mart_year_backfill": density.density_mart_year_backfill,
    # diversity pipeline
    "regional_observations_2025": diversity.regional_observations_2025,
    "species_abundance_2025": diversity.species_abundance_2025,
    "species_relative_abundance_2025": diversity.species_relative_abundance_2025,
    "site_shannon_2025": diversity.site_shannon_2025,
    "regional_sites_2025": diversity.regional_sites_2025,
    "biodiversity_mart_2025": diversity.biodiversity_mart_2025,
    "multi_year_site_diversity": diversity.multi_year_site_diversity,
    # data quality
    "survey_quality_report": quality.survey_quality_report,
    "assertion_failing_rows": quality.assertion_failing_rows,
    "not_null_counts": quality.not_null_counts,
    "survey_quality_gate": quality.survey_quality_gate,
    "reconciled_raw_tables": reconcile.reconciled_raw_tables,
    "grain_uniqueness_report": quality.grain_uniqueness_report,
    # reports
    "region_diversity_summary_2025": reports.region_diversity_summary_2025,
    "site_diversity_change": reports.site_diversity_change,
    "state_gamma_diversity": reports.state_gamma_diversity,
    "dominant_species_2025": reports.dominant_species_2025,
    "top_diverse_sites_2025": reports.top_diverse_sites_2025,
    "state_species_totals_2025": reports.state_species_totals_2025,
    "effort_correction_effect_2025": reports.effort_correction_effect_2025,
    "kelp_occupancy_by_region_year": reports.kelp_occupancy_by_region_year,
    "kelp_density_by_region_year": reports.kelp_density_by_region_year,
    "density_quantiles_by_region_year": reports.density_quantiles_by_region_year,
    "top_kelp_sites_by_year": reports.top_kelp_sites_by_year,
    "kelp_density_vs_diversity": reports.kelp_density_vs_diversity,
    "site_coordinate_mart_mismatch": reports.site_coordinate_mart_mismatch,
    "canopy_species_site_year_density": reports.canopy_species_site_year_density,
    "site_species_turnover": reports.site_species_turnover,
    "kelp_presence_spells": history.kelp_presence_spells,
    "kelp_site_trends": history.kelp_site_trends,
    "kelp_abundance_index": history.kelp_abundance_index,
    # every species
    "transect_effort_corrected_density_by_species": species.transect_effort_corrected_density_by_species,
    "transect_visit_effort_by_depth": species.transect_visit_effort_by_depth,
    "multi_species_density_mart": species.multi_species_density_mart,
    "site_community_uniqueness_2025": species.site_community_uniqueness_2025,
    "site_richness_at_equal_effort": species.site_richness_at_equal_effort,
    # audits
    "west_coast_raw_union": audits.west_coast_raw_union,
    "site_name_collisions": audits.site_name_collisions,
    "site_name_variants": audits.site_name_variants,
    "duplicate_observation_audit": audits.duplicate_observation_audit,
    "placeholder_row_audit": audits.placeholder_row_audit,
    "year_date_mismatch_audit": audits.year_date_mismatch_audit,
    "canopy_stipes_audit": audits.canopy_stipes_audit,
    "coordinate_drift_audit": audits.coordinate_drift_audit,
    "transect_depth_split_audit": audits.transect_depth_split_audit,
    "distance_effort_audit": audits.distance_effort_audit,
    "classcode_vocabulary": audits.classcode_vocabulary,
    "species_occurrence_by_year": audits.species_occurrence_by_year,
    "species_first_last_seen": audits.species_first_last_seen,
    "species_absence_records": audits.species_absence_records,
    "site_survey_effort": audits.site_survey_effort,
    "site_survey_gaps": audits.site_survey_gaps,
    "survey_coverage_by_state_year": audits.survey_coverage_by_state_year,
    "west_coast_site_registry": audits.west_coast_site_registry,
    # landing zone
    "landed_csv_parse": landing.landed_csv_parse,
    "landed_quarantine_report": landing.landed_quarantine_report,
    "landed_file_header_check": landing.landed_file_header_check,
    "landed_file_versions": landing.landed_file_versions,
    "late_upload_report": landing.late_upload_report,
    "landed_unknown_sites": landing.landed_unknown_sites,
    "uploaded_site_matches": landing.uploaded_site_matches,
    "landed_upload_merge": landing.landed_upload_merge,
    "survey_upload_history": landing.survey_upload_history,
    "survey_csv_load": exports.survey_csv_load,
    "upload_batch_refresh": refresh.upload_batch_refresh,
    # refreshes and streams
    "refresh_all_models": refresh.refresh_all_models,
    "landed_upload_stream": refresh.landed_upload_stream,
    "kelp_mart_stream_refresh": refresh.kelp_mart_stream_refresh,
    "biodiversity_mart_stream_refresh": refresh.biodiversity_mart_stream_refresh,
}
