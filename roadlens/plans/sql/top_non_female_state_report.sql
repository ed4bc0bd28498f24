-- Report of analysis code 5: the top non-female licence state rendered as 'state - count'.
SELECT 'Licence state with the most non-female people' AS a,
       coalesce(DRVR_LIC_STATE_ID, 'None') || ' - ' || CAST(people AS VARCHAR) AS b
FROM (
  SELECT DRVR_LIC_STATE_ID, count(*) AS people
  FROM crash_persons
  WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
  GROUP BY DRVR_LIC_STATE_ID
  ORDER BY people DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
  LIMIT 1
)
