-- Zero-populated California rows per site-year.
SELECT Site AS site_name, Year AS year,
       count(*) AS placeholder_rows,
       count(*) FILTER (WHERE Distance IS NULL) AS null_distance_rows,
       count(*) FILTER (WHERE Distance = 0) AS zero_distance_rows,
       count(DISTINCT regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS species,
       Year < 2018 AS expected
FROM algae_ca
WHERE Amount = 0
GROUP BY Site, Year
