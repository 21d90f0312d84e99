-- Survey effort per site and year.
WITH visits AS (
    SELECT state, Site, Year, Date, Transect, count(*) AS n,
           bool_or(Distance < 30) AS sub, max(Distance) AS maxd
    FROM west_coast_raw_union
    GROUP BY state, Site, Year, Date, Transect
),
effort AS (
    SELECT state, Site, Year, CAST(sum(n) AS BIGINT) AS rows,
        count(DISTINCT Date) AS survey_dates,
        count(*) FILTER (WHERE Date IS NOT NULL AND Transect IS NOT NULL) AS transect_visits,
        count(*) FILTER (WHERE Date IS NOT NULL AND Transect IS NOT NULL AND coalesce(sub, false)) AS subsampled_visits,
        sum(maxd) FILTER (WHERE Date IS NOT NULL AND Transect IS NOT NULL) AS metres_surveyed
    FROM visits GROUP BY state, Site, Year
),
species AS (
    SELECT state, Site, Year,
        count(DISTINCT regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS sr
    FROM west_coast_raw_union WHERE Amount > 0
    GROUP BY state, Site, Year
)
SELECT e.state, e.Site AS site_name, e.Year AS year, e.rows, e.survey_dates, e.transect_visits,
       e.subsampled_visits, e.metres_surveyed, coalesce(s.sr, 0) AS species_recorded
FROM effort e
LEFT JOIN species s ON s.state = e.state AND s.Site IS NOT DISTINCT FROM e.Site
                   AND s.Year IS NOT DISTINCT FROM e.Year
