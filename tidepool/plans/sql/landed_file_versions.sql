-- Version history of each landed file path.
SELECT path, count(*) AS deliveries, count(DISTINCT delivery_id) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_max(delivery_id, (received_at, delivery_id)) AS latest_delivery_id,
       count(DISTINCT delivery_id) - 1 AS superseded
FROM landed_files
GROUP BY path
