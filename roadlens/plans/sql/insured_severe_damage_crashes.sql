-- Distinct crashes with a NO DAMAGE note and a unit above damage level 4 with no NO INSURANCE charge.
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crashes
FROM crash_units u
WHERE NOT EXISTS (
    SELECT 1 FROM crash_charges c
    WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'NO INSURANCE')
  )
  AND EXISTS (
    SELECT 1 FROM crash_damages d
    WHERE d.CRASH_ID = u.CRASH_ID AND contains(d.DAMAGED_PROPERTY, 'NO DAMAGE')
  )
  AND (coalesce(TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS DOUBLE) > 4, false)
       OR coalesce(TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS DOUBLE) > 4, false))
