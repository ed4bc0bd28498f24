WITH units AS (
    SELECT CRASH_ID, UNIT_NBR FROM (SELECT DISTINCT * FROM crash_units)
    WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
    GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) = 1
), people AS (
    SELECT *, count(*) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR) AS versions
    FROM (SELECT DISTINCT * FROM crash_persons)
)
SELECT * EXCLUDE (versions) FROM people
WHERE versions = 1 AND PRSN_NBR IS NOT NULL AND (CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)
