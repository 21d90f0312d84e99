-- California observation rows breaking a declared not-null rule, one row per rule.
SELECT o.*, r.failed_column, r.severity
FROM ca_observations o
JOIN (VALUES
    ('site_name', 'error'), ('latitude', 'error'), ('longitude', 'error'),
    ('survey_year', 'error'), ('survey_date', 'error'), ('transect_number', 'error'),
    ('species_common_name', 'error'), ('amount', 'error'), ('distance_surveyed_m', 'warn'),
    ('is_presence_record', 'error'), ('is_subsampled', 'error')
) r(failed_column, severity)
ON (r.failed_column = 'site_name' AND o.site_name IS NULL)
OR (r.failed_column = 'latitude' AND o.latitude IS NULL)
OR (r.failed_column = 'longitude' AND o.longitude IS NULL)
OR (r.failed_column = 'survey_year' AND o.survey_year IS NULL)
OR (r.failed_column = 'survey_date' AND o.survey_date IS NULL)
OR (r.failed_column = 'transect_number' AND o.transect_number IS NULL)
OR (r.failed_column = 'species_common_name' AND o.species_common_name IS NULL)
OR (r.failed_column = 'amount' AND o.amount IS NULL)
OR (r.failed_column = 'distance_surveyed_m' AND o.distance_surveyed_m IS NULL)
OR (r.failed_column = 'is_presence_record' AND o.is_presence_record IS NULL)
OR (r.failed_column = 'is_subsampled' AND o.is_subsampled IS NULL)
