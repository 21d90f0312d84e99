-- Feather Boa Kelp presence density per state, site and year.
WITH rows AS (
    SELECT state, Site AS site_name, Latitude AS latitude, Longitude AS longitude, Year AS survey_year,
           CAST(Date AS DATE) AS survey_date, Transect AS transect_number, Depth_ft AS depth_ft,
           Stipes, Distance
    FROM west_coast_raw_union
    WHERE regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') = 'Feather Boa Kelp'
      AND Amount = 1
),
visits AS (
    SELECT state, site_name, survey_year, transect_number,
        count(*) AS plant_count, sum(Stipes) AS total_stipes,
        bool_or(coalesce(Distance < 30, false)) AS is_subsampled,
        round(CAST(sum(Stipes) AS DOUBLE) / nullif(max(Distance), 0) * 10000) / 10000 + 0.0 AS spm,
        round(CAST(sum(Stipes) AS DOUBLE) / nullif(max(Distance), 0) * 30 * 10) / 10 + 0.0 AS x30
    FROM rows
    GROUP BY state, site_name, latitude, longitude, survey_year, survey_date, transect_number, depth_ft
)
SELECT state, site_name, survey_year AS year,
    count(DISTINCT transect_number) AS transects_occupied,
    CAST(sum(plant_count) AS BIGINT) AS total_plants,
    CAST(sum(total_stipes) AS BIGINT) AS total_stipes,
    CASE WHEN count(spm) > 0 THEN
        sign(sum(CAST(round(spm * 10000) AS HUGEINT)))
        * ((2 * abs(sum(CAST(round(spm * 10000) AS HUGEINT))) + count(spm)) // (2 * count(spm))) / 10000 + 0.0
    END AS avg_stipes_per_meter,
    sum(CAST(round(x30 * 10) AS HUGEINT)) / 10.0 AS total_stipes_extrapolated,
    bool_or(is_subsampled) AS any_subsampled
FROM visits
GROUP BY state, site_name, survey_year
