-- The licence state with the most non-female person rows, ties to the smaller state, NULL last.
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS people
FROM crash_persons
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY people DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
