-- Shannon index and richness in each site's first and last surveyed year.
WITH rows AS (
    SELECT * FROM multi_year_site_diversity WHERE site_name IS NOT NULL AND year IS NOT NULL
),
span AS (
    SELECT site_name, state, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT year) AS years
    FROM rows GROUP BY site_name, state
)
SELECT
    s.site_name, s.state, s.first_year, s.last_year,
    f.shannon_index AS shannon_first,
    l.shannon_index AS shannon_last,
    round((l.shannon_index - f.shannon_index) * 10000) / 10000 + 0.0 AS shannon_change,
    f.species_richness AS richness_first,
    l.species_richness AS richness_last
FROM span s
JOIN rows f ON f.site_name = s.site_name AND f.state = s.state AND f.year = s.first_year
JOIN rows l ON l.site_name = s.site_name AND l.state = s.state AND l.year = s.last_year
WHERE s.years >= 2
