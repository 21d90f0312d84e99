-- Typed, cleaned and flagged California observations.
SELECT
    Site AS site_name,
    CAST(Latitude AS DOUBLE) AS latitude,
    CAST(Longitude AS DOUBLE) AS longitude,
    CAST(Year AS BIGINT) AS survey_year,
    CAST(Date AS DATE) AS survey_date,
    CAST(Depth_ft AS DOUBLE) AS depth_ft,
    CAST(Transect AS BIGINT) AS transect_number,
    regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS species_common_name,
    CAST(Amount AS BIGINT) AS amount,
    CAST(Stipes AS BIGINT) AS stipe_count,
    CAST(Distance AS DOUBLE) AS distance_surveyed_m,
    coalesce(Amount = 1, false) AS is_presence_record,
    coalesce(Distance < 30, false) AS is_subsampled
FROM algae_ca
