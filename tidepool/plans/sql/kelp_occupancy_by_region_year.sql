-- Occupied share of surveyed transects per region and year.
SELECT
    ca_region, survey_year,
    count(*) FILTER (WHERE NOT is_absence_record) AS occupied,
    count(*) FILTER (WHERE is_absence_record) AS empty,
    round(CAST(count(*) FILTER (WHERE NOT is_absence_record) AS DOUBLE) / count(*) * 10000) / 10000 + 0.0
        AS occupancy
FROM kelp_transect_occupancy
GROUP BY ca_region, survey_year
