-- Per make: unit deaths and injuries, each NULL when all its values are NULL.
SELECT VEH_MAKE_ID,
       CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATHS,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS TOTAL_INJURIES
FROM crash_units
GROUP BY VEH_MAKE_ID
