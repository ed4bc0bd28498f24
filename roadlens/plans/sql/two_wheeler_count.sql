-- Unit rows whose upper-cased body style contains MOTORCYCLE.
SELECT CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')
