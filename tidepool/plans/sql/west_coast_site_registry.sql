-- Site reference for all states: exact 6 dp mean coordinates, years, CA region.
WITH s AS (
    SELECT state, Site AS site_name,
        CASE WHEN count(Latitude) > 0 THEN
            sign(sum(CAST(round(Latitude * 1e10) AS HUGEINT)))
            * ((2 * abs(sum(CAST(round(Latitude * 1e10) AS HUGEINT))) + count(Latitude) * 10000)
               // (2 * count(Latitude) * 10000)) / 1e6 + 0.0
        END AS latitude,
        CASE WHEN count(Longitude) > 0 THEN
            sign(sum(CAST(round(Longitude * 1e10) AS HUGEINT)))
            * ((2 * abs(sum(CAST(round(Longitude * 1e10) AS HUGEINT))) + count(Longitude) * 10000)
               // (2 * count(Longitude) * 10000)) / 1e6 + 0.0
        END AS longitude,
        min(Year) AS first_survey_year, max(Year) AS last_survey_year,
        count(DISTINCT Year) AS years_surveyed
    FROM west_coast_raw_union
    GROUP BY state, Site
)
SELECT *,
    CASE WHEN state = 'CA' THEN
        CASE WHEN latitude >= 37.83 THEN 'Northern' WHEN latitude >= 34.45 THEN 'Central'
             ELSE 'Southern' END
    END AS ca_region
FROM s
