-- For each body style, the makes with the most unit rows, ties kept.
WITH counts AS (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS units
  FROM crash_units
  GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID
), best AS (
  SELECT *, max(units) OVER (PARTITION BY VEH_BODY_STYL_ID) AS top_units FROM counts
)
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, units FROM best WHERE units = top_units
