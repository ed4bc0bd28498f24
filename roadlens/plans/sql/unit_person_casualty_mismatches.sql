WITH people AS (
    SELECT CRASH_ID, UNIT_NBR,
           count(DISTINCT PRSN_NBR) FILTER (WHERE DEATH_CNT > 0) AS persons_killed,
           count(DISTINCT PRSN_NBR) FILTER (WHERE TOT_INJRY_CNT > 0) AS persons_injured
    FROM crash_persons GROUP BY CRASH_ID, UNIT_NBR
), admitted AS (
    SELECT CRASH_ID, UNIT_NBR, max(DEATH_CNT) AS unit_deaths, max(TOT_INJRY_CNT) AS unit_injuries
    FROM crash_units GROUP BY CRASH_ID, UNIT_NBR
)
SELECT CRASH_ID, UNIT_NBR, unit_deaths, persons_killed, unit_injuries, persons_injured
FROM people JOIN admitted USING (CRASH_ID, UNIT_NBR)
WHERE persons_killed > unit_deaths OR persons_injured > unit_injuries
