-- Per unit key, the (unit row, speed charge, licensed-class person) combinations of the join.
SELECT u.CRASH_ID, u.UNIT_NBR, CAST(count(*) AS BIGINT) AS triples
FROM crash_units u
JOIN crash_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_CLS_ID IS NOT NULL AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
GROUP BY u.CRASH_ID, u.UNIT_NBR
