-- Every make with unit deaths, injuries, their total and the dense rank of the total (NULL last).
WITH totals AS (
  SELECT VEH_MAKE_ID,
         CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATHS,
         CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS TOTAL_INJURIES
  FROM crash_units
  GROUP BY VEH_MAKE_ID
)
SELECT VEH_MAKE_ID, TOTAL_DEATHS, TOTAL_INJURIES,
       TOTAL_DEATHS + TOTAL_INJURIES AS TOTAL_DEATH_INJURIES_CNT,
       CAST(dense_rank() OVER (ORDER BY TOTAL_DEATHS + TOTAL_INJURIES DESC NULLS LAST) AS INTEGER) AS casualty_rank
FROM totals
