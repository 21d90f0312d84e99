-- Site names used in more than one state.
SELECT Site AS site_name, list_sort(list(DISTINCT state)) AS states, count(*) AS row_count
FROM west_coast_raw_union
WHERE Site IS NOT NULL
GROUP BY Site
HAVING count(DISTINCT state) >= 2
