-- Distinct crashes with a unit of more than two deaths that has a MALE person on its unit key.
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crashes
FROM crash_units u
WHERE u.DEATH_CNT > 2
  AND EXISTS (
    SELECT 1 FROM crash_persons p
    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_GNDR_ID = 'MALE'
  )
