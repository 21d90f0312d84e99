-- Raw rows occurring more than once in their table.
SELECT state, Site, Latitude, Longitude, Year, Date, Depth_ft, Transect, Classcode, Amount, Stipes, Distance,
       count(*) AS copies
FROM west_coast_raw_union
GROUP BY ALL
HAVING count(*) >= 2
