-- Occupied (since 2018) and empty transect visits stacked, with the site's region.
WITH stacked AS (
    SELECT *, false AS is_absence_record FROM kelp_transect_density WHERE survey_year >= 2018
    UNION ALL
    SELECT * FROM kelp_transect_absences
)
SELECT s.*, coalesce(r.ca_region, 'Southern') AS ca_region
FROM stacked s
LEFT JOIN ca_region_assignment r ON s.site_name = r.site_name
