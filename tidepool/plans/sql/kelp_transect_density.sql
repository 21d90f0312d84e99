-- Giant Kelp presence rows rolled up per transect visit.
SELECT
    site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft,
    CAST(count(*) AS BIGINT) AS plant_count,
    CAST(sum(stipe_count) AS BIGINT) AS total_stipes,
    max(distance_surveyed_m) AS distance_surveyed_m,
    bool_or(is_subsampled) AS is_subsampled,
    round(CAST(sum(stipe_count) AS DOUBLE) / nullif(max(distance_surveyed_m), 0) * 10000) / 10000 + 0.0
        AS stipes_per_meter,
    round(CAST(sum(stipe_count) AS DOUBLE) / nullif(max(distance_surveyed_m), 0) * 30 * 10) / 10 + 0.0
        AS stipes_per_30m_extrapolated
FROM ca_observations
WHERE species_common_name = 'Giant Kelp' AND is_presence_record
GROUP BY site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft
