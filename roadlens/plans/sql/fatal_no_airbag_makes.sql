-- Top five car makes by pairs of car and killed driver without airbag deployment on the same unit.
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS total_crashes
FROM crash_units u
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR')
  AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY u.VEH_MAKE_ID
ORDER BY total_crashes DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
