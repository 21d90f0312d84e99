-- Surveying done per state and year.
WITH cov AS (
    SELECT state, Year,
        count(DISTINCT Site) AS sites,
        count(DISTINCT (Site, Date)) FILTER (WHERE Site IS NOT NULL AND Date IS NOT NULL) AS site_visits,
        count(*) AS rows,
        count(DISTINCT CASE WHEN Amount > 0 THEN
            regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') END) AS species
    FROM west_coast_raw_union
    GROUP BY state, Year
),
first_seen AS (
    SELECT state, first_year, count(*) AS new_sites
    FROM (SELECT state, Site, min(Year) AS first_year FROM west_coast_raw_union
          WHERE Site IS NOT NULL GROUP BY state, Site)
    GROUP BY state, first_year
)
SELECT c.state, c.Year AS year, c.sites, c.site_visits, c.rows, c.species,
       coalesce(f.new_sites, 0) AS new_sites
FROM cov c
LEFT JOIN first_seen f ON f.state = c.state AND f.first_year IS NOT DISTINCT FROM c.Year
