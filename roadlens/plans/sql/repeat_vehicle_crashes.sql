-- Plausible VINs (17 VIN characters, not one character repeated) found in two or more crashes.
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes, CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}')
  AND replace(VIN, substr(VIN, 1, 1), '') <> ''
GROUP BY VIN
HAVING count(DISTINCT CRASH_ID) >= 2
