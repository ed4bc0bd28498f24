-- Person rows with a recorded gender other than FEMALE, per driver licence state.
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS people
FROM crash_persons
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
