-- NULL count of every raw column of the three raw tables.
WITH stacked AS (
    SELECT 'algae_ca' AS table_name, * FROM algae_ca
    UNION ALL BY NAME
    SELECT 'algae_or' AS table_name, * FROM algae_or
    UNION ALL BY NAME
    SELECT 'algae_wa' AS table_name, * FROM algae_wa
),
counts AS (
    SELECT table_name, count(*) AS total_rows,
        count(*) - count(Site) AS Site, count(*) - count(Latitude) AS Latitude,
        count(*) - count(Longitude) AS Longitude, count(*) - count(Year) AS Year,
        count(*) - count(Date) AS Date, count(*) - count(Depth_ft) AS Depth_ft,
        count(*) - count(Transect) AS Transect, count(*) - count(Classcode) AS Classcode,
        count(*) - count(Amount) AS Amount, count(*) - count(Stipes) AS Stipes,
        count(*) - count(Distance) AS Distance
    FROM stacked GROUP BY table_name
)
SELECT table_name, column_name, total_rows, CAST(null_count AS BIGINT) AS null_count
FROM counts
UNPIVOT (null_count FOR column_name IN (Site, Latitude, Longitude, Year, Date, Depth_ft,
                                        Transect, Classcode, Amount, Stipes, Distance))
