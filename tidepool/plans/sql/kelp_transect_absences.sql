-- Visits since 2018 with no Giant Kelp presence, as zero records.
SELECT
    c.*,
    CAST(0 AS BIGINT) AS plant_count,
    CAST(0 AS BIGINT) AS total_stipes,
    c.depth_ft AS distance_surveyed_m,
    false AS is_subsampled,
    CAST(0.0 AS DOUBLE) AS stipes_per_meter,
    CAST(0.0 AS DOUBLE) AS stipes_per_30m_extrapolated,
    true AS is_absence_record
FROM (
    SELECT DISTINCT site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft
    FROM ca_observations
    WHERE survey_year >= 2018
) c
WHERE NOT EXISTS (
    SELECT 1 FROM kelp_transect_density d
    WHERE d.site_name = c.site_name AND d.survey_year = c.survey_year
      AND d.survey_date = c.survey_date AND d.transect_number = c.transect_number
)
