-- Per crash id of the units table: unit rows, person rows, unit deaths and injuries.
WITH u AS (
  SELECT CRASH_ID, count(*) AS units, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
  FROM crash_units GROUP BY CRASH_ID
), p AS (
  SELECT CRASH_ID, count(*) AS persons FROM crash_persons GROUP BY CRASH_ID
)
SELECT u.CRASH_ID, CAST(u.units AS BIGINT) AS units, CAST(coalesce(p.persons, 0) AS BIGINT) AS persons,
       CAST(u.deaths AS BIGINT) AS deaths, CAST(u.injuries AS BIGINT) AS injuries
FROM u LEFT JOIN p ON p.CRASH_ID = u.CRASH_ID
