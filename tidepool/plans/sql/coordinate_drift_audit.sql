-- Spread of each site's recorded coordinates.
SELECT state, Site AS site_name, count(*) AS rows_with_coordinates,
       min(Latitude) AS lat_min, max(Latitude) AS lat_max,
       min(Longitude) AS lon_min, max(Longitude) AS lon_max,
       max(Latitude) - min(Latitude) AS lat_spread,
       max(Longitude) - min(Longitude) AS lon_spread,
       (max(Latitude) - min(Latitude) > 0.002) OR (max(Longitude) - min(Longitude) > 0.002) AS moved
FROM west_coast_raw_union
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
GROUP BY state, Site
