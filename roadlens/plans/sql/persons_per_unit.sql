-- For every complete unit key of the units table: person rows and charge rows pointing at it.
WITH k AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
), p AS (
  SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM crash_persons GROUP BY CRASH_ID, UNIT_NBR
), c AS (
  SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM crash_charges GROUP BY CRASH_ID, UNIT_NBR
)
SELECT k.CRASH_ID, k.UNIT_NBR, CAST(coalesce(p.n, 0) AS BIGINT) AS persons, CAST(coalesce(c.n, 0) AS BIGINT) AS charges
FROM k
LEFT JOIN p ON p.CRASH_ID = k.CRASH_ID AND p.UNIT_NBR = k.UNIT_NBR
LEFT JOIN c ON c.CRASH_ID = k.CRASH_ID AND c.UNIT_NBR = k.UNIT_NBR
