-- Raw rows dated in another year than their Year column.
SELECT state, Site AS site_name, Year AS year, Date AS date, count(*) AS row_count
FROM west_coast_raw_union
WHERE Date IS NOT NULL AND Year IS NOT NULL
  AND TRY_CAST(substr(Date, 1, 4) AS BIGINT) <> Year
GROUP BY state, Site, Year, Date
