-- Unit rows with a NO INSURANCE charge on their unit key, per plate state.
SELECT u.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS units
FROM crash_units u
WHERE EXISTS (
  SELECT 1 FROM crash_charges c
  WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'NO INSURANCE')
)
GROUP BY u.VEH_LIC_STATE_ID
