-- Report of analysis code 2: the labelled motorcycle unit count.
SELECT 'Motorcycle units' AS a, CAST(count(*) AS BIGINT) AS b
FROM crash_units
WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')
