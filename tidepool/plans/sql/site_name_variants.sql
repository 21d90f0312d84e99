-- Spellings of a site name differing only in case or white space.
WITH per_value AS (
    SELECT state, Site, count(*) AS n,
        lower(regexp_replace(
            regexp_replace(Site, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
            '[\s\x{0B}\x{85}\pZ]+', ' ', 'g')) AS normalized_name
    FROM west_coast_raw_union
    WHERE Site IS NOT NULL
    GROUP BY state, Site
)
SELECT state, normalized_name, list_sort(list(Site)) AS variants, CAST(sum(n) AS BIGINT) AS row_count
FROM per_value
GROUP BY state, normalized_name
HAVING count(*) >= 2
