SELECT u.CRASH_ID, u.deaths, u.injuries, u.hit_and_run, COALESCE(c.charges, 0) AS charges
FROM (
  SELECT CRASH_ID, SUM(DEATH_CNT) AS deaths, SUM(TOT_INJRY_CNT) AS injuries,
         COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') > 0 AS hit_and_run
  FROM crash_units GROUP BY CRASH_ID
) u
LEFT JOIN (SELECT CRASH_ID, COUNT(CHARGE) AS charges FROM crash_charges GROUP BY CRASH_ID) c USING (CRASH_ID)
