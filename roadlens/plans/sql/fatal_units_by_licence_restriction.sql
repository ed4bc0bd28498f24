-- Per licence restriction: distinct units listed with it, and those with a unit row of DEATH_CNT > 0.
WITH listed AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID
  FROM driver_restrictions
  WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
), fatal AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units
  WHERE DEATH_CNT > 0 AND UNIT_NBR IS NOT NULL
)
SELECT l.DRVR_LIC_RESTRIC_ID,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(f.CRASH_ID) AS BIGINT) AS fatal_units
FROM listed l
LEFT JOIN fatal f ON f.CRASH_ID = l.CRASH_ID AND f.UNIT_NBR = l.UNIT_NBR
GROUP BY l.DRVR_LIC_RESTRIC_ID
