"""Plain-SQL statements of what the jobs compute, for cross-checking.

Each ``sql/<name>.sql`` file states one job as a single SELECT over the raw
tables (``algae_ca``, ``algae_or``, ``algae_wa``, ``landed_files``) and over
other jobs by name. :func:`reference_sql` inlines those jobs as CTEs, giving
a self-contained query in a portable SQL dialect (it runs on DuckDB). The
test suite runs each statement beside the Spark job and compares results.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs each statement reads by name, besides the raw tables.
DEPENDS = {
    "ca_observations": [],
    "kelp_transect_density": ["ca_observations"],
    "kelp_transect_absences": ["ca_observations", "kelp_transect_density"],
    "ca_site_registry": ["ca_observations"],
    "ca_region_assignment": ["ca_site_registry"],
    "regional_observations_2025": [],
    "species_abundance_2025": ["regional_observations_2025"],
    "species_relative_abundance_2025": ["species_abundance_2025"],
    "site_shannon_2025": ["species_relative_abundance_2025"],
    "regional_sites_2025": ["regional_observations_2025"],
    "biodiversity_mart_2025": ["regional_sites_2025", "site_shannon_2025"],
    "multi_year_site_diversity": [],
    "kelp_transect_occupancy": ["kelp_transect_density", "kelp_transect_absences",
                                "ca_region_assignment"],
    "kelp_occupancy_by_region_year": ["kelp_transect_occupancy"],
    "kelp_density_by_region_year": ["kelp_transect_density", "ca_region_assignment"],
    "top_diverse_sites_2025": ["biodiversity_mart_2025"],
    "region_diversity_summary_2025": ["biodiversity_mart_2025"],
    "site_diversity_change": ["multi_year_site_diversity"],
    "state_gamma_diversity": [],
    "dominant_species_2025": ["species_abundance_2025"],
    "state_species_totals_2025": ["species_abundance_2025"],
    "effort_correction_effect_2025": ["regional_observations_2025"],
    "site_coordinate_mart_mismatch": ["ca_site_registry", "regional_sites_2025"],
    "not_null_counts": [],
    "assertion_failing_rows": ["ca_observations"],
    "west_coast_raw_union": [],
    "site_name_collisions": ["west_coast_raw_union"],
    "site_name_variants": ["west_coast_raw_union"],
    "duplicate_observation_audit": ["west_coast_raw_union"],
    "placeholder_row_audit": [],
    "year_date_mismatch_audit": ["west_coast_raw_union"],
    "canopy_stipes_audit": ["west_coast_raw_union"],
    "coordinate_drift_audit": ["west_coast_raw_union"],
    "transect_depth_split_audit": [],
    "distance_effort_audit": ["west_coast_raw_union"],
    "classcode_vocabulary": ["west_coast_raw_union"],
    "species_occurrence_by_year": ["west_coast_raw_union"],
    "species_first_last_seen": ["west_coast_raw_union"],
    "species_absence_records": [],
    "site_survey_effort": ["west_coast_raw_union"],
    "site_survey_gaps": ["west_coast_raw_union"],
    "survey_coverage_by_state_year": ["west_coast_raw_union"],
    "west_coast_site_registry": ["west_coast_raw_union"],
    "landed_file_versions": [],
    "canopy_species_site_year_density": ["west_coast_raw_union"],
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained statement for job ``name``."""
    deps: list[str] = []
    _closure(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
