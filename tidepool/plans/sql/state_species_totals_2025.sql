-- 2025 totals per state and species with the state share.
SELECT state, species, sites, total_amount,
       round(total_amount / sum(total_amount) OVER (PARTITION BY state) * 10000) / 10000 + 0.0
           AS state_share
FROM (
    SELECT state, species, count(*) AS sites, sum(normalized_amount) AS total_amount
    FROM species_abundance_2025
    GROUP BY state, species
)
