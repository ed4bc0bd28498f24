SELECT p.DRVR_LIC_CLS_ID, e.DRVR_LIC_ENDORS_ID, COUNT(DISTINCT (p.CRASH_ID, p.UNIT_NBR)) AS units
FROM crash_persons p JOIN driver_endorsements e ON p.CRASH_ID = e.CRASH_ID AND p.UNIT_NBR = e.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER'
GROUP BY ALL
