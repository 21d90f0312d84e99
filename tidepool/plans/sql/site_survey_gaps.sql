-- Unsurveyed years between each site's first and last survey.
WITH s AS (
    SELECT state, Site, min(Year) AS first_year, max(Year) AS last_year,
           count(DISTINCT Year) AS years_surveyed, list(DISTINCT Year) FILTER (WHERE Year IS NOT NULL) AS yrs
    FROM west_coast_raw_union
    WHERE Site IS NOT NULL
    GROUP BY state, Site
)
SELECT state, Site AS site_name, first_year, last_year, years_surveyed,
       coalesce(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(yrs, y)),
                CAST([] AS BIGINT[])) AS missing_years,
       CAST(coalesce(len(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(yrs, y))), 0) AS BIGINT)
           AS gap_count
FROM s
