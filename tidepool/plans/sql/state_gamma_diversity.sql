-- Diversity of the pooled community of each state and year.
WITH stacked AS (
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, 'CA' AS state FROM algae_ca
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, 'OR' AS state FROM algae_or
    UNION ALL
    SELECT Site, Year, Classcode, Amount, Stipes, Distance, 'WA' AS state FROM algae_wa
),
obs AS (
    SELECT Site, Year AS year, state,
        CASE WHEN Classcode IN ('Southern Sea Palm (<30)', 'Southern Sea Palm (>30)')
             THEN 'Southern Sea Palm' ELSE Classcode END AS species,
        CAST(Amount AS DOUBLE) / nullif(CAST(Distance AS DOUBLE), 0) * 30 AS amount_x,
        CAST(Stipes AS DOUBLE) / nullif(CAST(Distance AS DOUBLE), 0) * 30 AS stipes_x
    FROM stacked
),
abundance AS (
    SELECT state, year, species,
        sum(CASE WHEN species IN ('Giant Kelp', 'Feather Boa Kelp') THEN stipes_x
                 WHEN species IS DISTINCT FROM 'No Blade Kelp' THEN amount_x END) AS a
    FROM obs GROUP BY state, year, species
),
shares AS (
    SELECT *, a / sum(a) OVER (PARTITION BY state, year) AS p FROM abundance WHERE a > 0
),
idx AS (
    SELECT state, year,
        round(-sum(p * ln(p)) * 10000) / 10000 + 0.0 AS shannon_index,
        CAST(count(DISTINCT species) AS BIGINT) AS species_richness
    FROM shares GROUP BY state, year
),
sites AS (
    SELECT state, year, count(DISTINCT Site) AS sites FROM obs GROUP BY state, year
)
SELECT
    i.state, i.year, i.shannon_index, i.species_richness,
    CASE WHEN i.species_richness <= 1 THEN 0.0
         ELSE round(i.shannon_index / ln(i.species_richness) * 10000) / 10000 + 0.0 END
        AS pielou_evenness,
    round(exp(i.shannon_index) * 10000) / 10000 + 0.0 AS hill_1d,
    s.sites
FROM idx i
JOIN sites s ON i.state = s.state AND i.year IS NOT DISTINCT FROM s.year
