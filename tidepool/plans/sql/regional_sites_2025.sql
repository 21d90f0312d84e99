-- Every site surveyed in 2025 with its unrounded mean coordinates.
SELECT site_name, state, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM regional_observations_2025
GROUP BY site_name, state
