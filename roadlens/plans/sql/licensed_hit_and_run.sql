-- Pairs of hit-and-run unit and licensed driver on the same unit key.
SELECT CAST(count(*) AS BIGINT) AS pairs
FROM crash_units u
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_HNR_FL = 'Y'
  AND p.PRSN_TYPE_ID = 'DRIVER'
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
