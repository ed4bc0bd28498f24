-- Makes in dense ranks 3 to 5 by unit deaths plus injuries, ties kept.
WITH totals AS (
  SELECT VEH_MAKE_ID,
         CAST(sum(DEATH_CNT) AS BIGINT) AS TOTAL_DEATHS,
         CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS TOTAL_INJURIES
  FROM crash_units
  GROUP BY VEH_MAKE_ID
), ranked AS (
  SELECT VEH_MAKE_ID, TOTAL_DEATHS, TOTAL_INJURIES,
         TOTAL_DEATHS + TOTAL_INJURIES AS TOTAL_DEATH_INJURIES_CNT,
         CAST(dense_rank() OVER (ORDER BY TOTAL_DEATHS + TOTAL_INJURIES DESC NULLS LAST) AS INTEGER) AS casualty_rank
  FROM totals
)
SELECT * FROM ranked WHERE casualty_rank BETWEEN 3 AND 5
