-- Distinct crash ids of units whose crash has a NO DAMAGE note.
SELECT DISTINCT u.CRASH_ID
FROM crash_units u
WHERE EXISTS (
  SELECT 1 FROM crash_damages d
  WHERE d.CRASH_ID = u.CRASH_ID AND contains(d.DAMAGED_PROPERTY, 'NO DAMAGE')
)
