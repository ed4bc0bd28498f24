-- Damage level read from each scale label of every unit row, and whether either exceeds 4.
SELECT CRASH_ID, UNIT_NBR,
       TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) AS level_1,
       TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) AS level_2,
       coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS DOUBLE) > 4, false)
         OR coalesce(TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS DOUBLE) > 4, false) AS severe
FROM crash_units
