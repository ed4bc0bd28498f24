SELECT 'both' AS level, VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS units, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
FROM crash_units GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID
UNION ALL
SELECT 'state', VEH_LIC_STATE_ID, NULL, count(*), sum(DEATH_CNT), sum(TOT_INJRY_CNT) FROM crash_units GROUP BY VEH_LIC_STATE_ID
UNION ALL
SELECT 'make', NULL, VEH_MAKE_ID, count(*), sum(DEATH_CNT), sum(TOT_INJRY_CNT) FROM crash_units GROUP BY VEH_MAKE_ID
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(DEATH_CNT), sum(TOT_INJRY_CNT) FROM crash_units
