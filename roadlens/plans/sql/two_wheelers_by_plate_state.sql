-- Motorcycle unit rows per plate state.
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')
GROUP BY VEH_LIC_STATE_ID
