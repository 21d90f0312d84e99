-- Every raw row of the three states with its state tag.
SELECT 'CA' AS state, Site, Latitude, Longitude, Year, Date, Depth_ft, Transect, Classcode, Amount, Stipes, Distance FROM algae_ca
UNION ALL
SELECT 'OR', Site, Latitude, Longitude, Year, Date, Depth_ft, Transect, Classcode, Amount, Stipes, Distance FROM algae_or
UNION ALL
SELECT 'WA', Site, Latitude, Longitude, Year, Date, Depth_ft, Transect, Classcode, Amount, Stipes, Distance FROM algae_wa
