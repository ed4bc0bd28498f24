-- Per make: unit rows and those whose damage level on either scale exceeds 4.
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE
         coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS DOUBLE) > 4, false)
         OR coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS DOUBLE) > 4, false)) AS BIGINT) AS severe_units
FROM crash_units
GROUP BY VEH_MAKE_ID
