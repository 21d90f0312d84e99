-- Every species absent from each CA transect visit since 2018.
WITH era AS (
    SELECT Site, Year, Date, Transect, Amount,
        regexp_replace(Classcode, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS species
    FROM algae_ca WHERE Year >= 2018
),
universe AS (SELECT DISTINCT species FROM era WHERE Amount > 0 AND species IS NOT NULL),
visits AS (
    SELECT DISTINCT Site, Year, Date, Transect FROM era
    WHERE Site IS NOT NULL AND Year IS NOT NULL AND Date IS NOT NULL AND Transect IS NOT NULL
),
present AS (
    SELECT DISTINCT species, Site, Year, Date, Transect FROM era
    WHERE Amount > 0 AND species IS NOT NULL
)
SELECT u.species, v.Site AS site_name, v.Year AS survey_year, CAST(v.Date AS DATE) AS survey_date,
       v.Transect AS transect_number
FROM visits v CROSS JOIN universe u
WHERE NOT EXISTS (
    SELECT 1 FROM present p
    WHERE p.species = u.species AND p.Site = v.Site AND p.Year = v.Year
      AND p.Date = v.Date AND p.Transect = v.Transect
)
