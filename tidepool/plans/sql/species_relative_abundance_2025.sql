-- Each species' share of its site's abundance.
SELECT
    site_name, year, state, species, normalized_amount,
    sum(normalized_amount) OVER (PARTITION BY site_name, year, state) AS site_total,
    normalized_amount / sum(normalized_amount) OVER (PARTITION BY site_name, year, state) AS p
FROM species_abundance_2025
