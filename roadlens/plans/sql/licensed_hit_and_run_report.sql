-- Report of analysis code 4: the labelled licensed hit-and-run pair count.
SELECT 'Hit-and-run units paired with licensed drivers' AS a, CAST(count(*) AS BIGINT) AS b
FROM crash_units u
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_HNR_FL = 'Y'
  AND p.PRSN_TYPE_ID = 'DRIVER'
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
