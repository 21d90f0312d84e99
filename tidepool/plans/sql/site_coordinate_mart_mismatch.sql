-- Registry coordinates (all years, 6 dp) against the 2025 unrounded means.
SELECT r.site_name,
       r.latitude AS registry_latitude, r.longitude AS registry_longitude,
       m.latitude AS mart_latitude, m.longitude AS mart_longitude,
       m.latitude - r.latitude AS lat_diff, m.longitude - r.longitude AS lon_diff
FROM ca_site_registry r
JOIN regional_sites_2025 m ON m.state = 'CA' AND m.site_name = r.site_name
WHERE r.site_name IS NOT NULL
