-- Unit keys of unit rows with no NO INSURANCE charge on their unit key.
SELECT u.CRASH_ID, u.UNIT_NBR
FROM crash_units u
WHERE NOT EXISTS (
  SELECT 1 FROM crash_charges c
  WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'NO INSURANCE')
)
