-- Report of analysis code 8: the five driver ZIPs with most alcohol-positive persons on cars.
SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS count
FROM crash_units u
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR')
  AND p.DRVR_ZIP IS NOT NULL AND p.PRSN_ALC_RSLT_ID = 'Positive'
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, p.DRVR_ZIP ASC
LIMIT 5
