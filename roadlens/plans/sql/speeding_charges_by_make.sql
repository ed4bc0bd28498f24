-- Unit and speed-charge pairs per make.
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS pairs
FROM crash_units u
JOIN crash_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED')
GROUP BY u.VEH_MAKE_ID
