-- Within each plate state, the makes in the top three dense ranks by deaths plus injuries.
WITH totals AS (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(sum(DEATH_CNT) + sum(TOT_INJRY_CNT) AS BIGINT) AS total
  FROM crash_units GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY total DESC NULLS LAST) AS INTEGER) AS state_rank
  FROM totals
)
SELECT * FROM ranked WHERE state_rank <= 3
