SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, count(DEATH_CNT) AS people, count(*) FILTER (WHERE DEATH_CNT > 0) AS killed,
       CASE WHEN count(DEATH_CNT) > 0 THEN count(*) FILTER (WHERE DEATH_CNT > 0) / count(DEATH_CNT) END AS killed_share
FROM crash_persons
GROUP BY PRSN_REST_ID, PRSN_AIRBAG_ID
