WITH named AS (
    SELECT DISTINCT row, factor, DEATH_CNT, TOT_INJRY_CNT
    FROM (
        SELECT row_number() OVER () AS row, DEATH_CNT, TOT_INJRY_CNT,
               unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor
        FROM crash_units
    )
    WHERE factor IS NOT NULL
)
SELECT factor, count(*) AS units, count(*) FILTER (WHERE DEATH_CNT > 0) AS fatal_units,
       sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
FROM named
GROUP BY factor
