-- The most abundant species of each site; ties to the first named species.
SELECT site_name, state, species, normalized_amount,
       round(normalized_amount / total * 10000) / 10000 + 0.0 AS share
FROM (
    SELECT *,
        sum(normalized_amount) OVER (PARTITION BY site_name, state) AS total,
        row_number() OVER (PARTITION BY site_name, state
                           ORDER BY normalized_amount DESC, species ASC NULLS LAST) AS rn
    FROM species_abundance_2025
)
WHERE rn = 1
