-- Report of analysis code 1: the labelled male_fatal_crashes count.
SELECT 'Crashes with a unit of more than 2 deaths that carried a male' AS a, crashes AS b
FROM (
  SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crashes
  FROM crash_units u
  WHERE u.DEATH_CNT > 2
    AND EXISTS (
      SELECT 1 FROM crash_persons p
      WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_GNDR_ID = 'MALE'
    )
)
