-- California transect visits recorded at more than one depth.
SELECT Site AS site_name, CAST(Date AS DATE) AS survey_date, Transect AS transect_number,
       min(Year) AS year, list_sort(list(DISTINCT Depth_ft) FILTER (WHERE Depth_ft IS NOT NULL)) AS depths,
       count(*) AS row_count
FROM algae_ca
WHERE Site IS NOT NULL AND Date IS NOT NULL AND Transect IS NOT NULL
GROUP BY Site, Date, Transect
HAVING count(DISTINCT Depth_ft) >= 2
