-- California sites: exact 6 dp mean coordinates (integer ticks) and year span.
SELECT
    site_name,
    CASE WHEN count(latitude) > 0 THEN
        sign(sum(CAST(round(latitude * 1e10) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(latitude * 1e10) AS HUGEINT))) + count(latitude) * 10000)
           // (2 * count(latitude) * 10000)) / 1e6 + 0.0
    END AS latitude,
    CASE WHEN count(longitude) > 0 THEN
        sign(sum(CAST(round(longitude * 1e10) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(longitude * 1e10) AS HUGEINT))) + count(longitude) * 10000)
           // (2 * count(longitude) * 10000)) / 1e6 + 0.0
    END AS longitude,
    min(survey_year) AS first_survey_year,
    max(survey_year) AS last_survey_year,
    CAST(count(DISTINCT survey_year) AS BIGINT) AS years_surveyed
FROM ca_observations
GROUP BY site_name
