-- The diversity mart for every year; zero distance gives NULL instead of failing.
WITH stacked AS (
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'CA' AS state FROM algae_ca
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'OR' AS state FROM algae_or
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, Latitude, Longitude, 'WA' AS state FROM algae_wa
),
obs AS (
    SELECT
        Site AS site_name, Year AS year, state, Latitude AS latitude, Longitude AS longitude,
        CASE WHEN Classcode IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)')
             THEN 'Southern Sea Palm' ELSE Classcode END AS species,
        CAST(Amount AS DOUBLE) / nullif(CAST(Distance AS DOUBLE), 0) * 30 AS amount_x,
        CAST(Stipes AS DOUBLE) / nullif(CAST(Distance AS DOUBLE), 0) * 30 AS stipes_x
    FROM stacked
),
abundance AS (
    SELECT site_name, year, state, species,
        sum(CASE WHEN species IN ('Giant Kelp', 'Feather Boa Kelp') THEN stipes_x
                 WHEN species IS DISTINCT FROM 'No Blade Kelp' THEN amount_x END) AS a
    FROM obs
    GROUP BY site_name, year, state, species
),
shares AS (
    SELECT *, a / sum(a) OVER (PARTITION BY site_name, year, state) AS p
    FROM abundance WHERE a > 0
),
shannon AS (
    SELECT site_name, year, state,
        round(-sum(p * ln(p)) * 10000) / 10000 + 0.0 AS shannon_index,
        CAST(count(DISTINCT species) AS BIGINT) AS species_richness
    FROM shares
    GROUP BY site_name, year, state
),
sites AS (
    SELECT site_name, state, year, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM obs
    GROUP BY site_name, state, year
)
SELECT
    r.site_name,
    r.year,
    r.state,
    r.latitude,
    r.longitude,
    coalesce(h.shannon_index, 0.0) AS shannon_index,
    CAST(coalesce(h.species_richness, 0) AS BIGINT) AS species_richness,
    CASE WHEN coalesce(h.species_richness, 0) <= 1 THEN 0.0
         ELSE round(h.shannon_index / ln(h.species_richness) * 10000) / 10000 + 0.0 END
        AS pielou_evenness,
    round(exp(coalesce(h.shannon_index, 0.0)) * 10000) / 10000 + 0.0 AS hill_1d,
    CASE WHEN r.state = 'CA' THEN
        CASE WHEN round(r.latitude * 1e6) / 1e6 >= 37.83 THEN 'Northern'
             WHEN round(r.latitude * 1e6) / 1e6 >= 34.45 THEN 'Central'
             ELSE 'Southern' END
    END AS ca_region
FROM sites r
LEFT JOIN shannon h ON r.site_name = h.site_name AND r.state = h.state AND r.year = h.year
