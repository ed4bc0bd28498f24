-- Rows or keys breaking the declared keys, one row per (table, rule).
WITH
units_d AS (SELECT *, count(*) AS _n FROM crash_units GROUP BY ALL),
persons_d AS (SELECT *, count(*) AS _n FROM crash_persons GROUP BY ALL),
charges_d AS (SELECT *, count(*) AS _n FROM crash_charges GROUP BY ALL),
damages_d AS (SELECT *, count(*) AS _n FROM crash_damages GROUP BY ALL),
endorsements_d AS (SELECT *, count(*) AS _n FROM driver_endorsements GROUP BY ALL),
restrictions_d AS (SELECT *, count(*) AS _n FROM driver_restrictions GROUP BY ALL),
checks AS (
  SELECT 'crash_units' AS table_name, 'null_crash_id' AS rule, (SELECT count(*) FROM crash_units WHERE CRASH_ID IS NULL) AS n
  UNION ALL SELECT 'crash_units', 'repeated_row', (SELECT sum(_n - 1) FROM units_d)
  UNION ALL SELECT 'crash_units', 'conflicting_key', (SELECT count(*) FROM (
      SELECT CRASH_ID, UNIT_NBR FROM units_d WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
      GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) >= 2))
  UNION ALL SELECT 'crash_persons', 'null_crash_id', (SELECT count(*) FROM crash_persons WHERE CRASH_ID IS NULL)
  UNION ALL SELECT 'crash_persons', 'repeated_row', (SELECT sum(_n - 1) FROM persons_d)
  UNION ALL SELECT 'crash_persons', 'conflicting_key', (SELECT count(*) FROM (
      SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons_d
      WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
      GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING count(*) >= 2))
  UNION ALL SELECT 'crash_persons', 'missing_unit', (SELECT count(*) FROM crash_persons x
      WHERE x.CRASH_ID IS NOT NULL AND x.UNIT_NBR IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
  UNION ALL SELECT 'crash_charges', 'null_crash_id', (SELECT count(*) FROM crash_charges WHERE CRASH_ID IS NULL)
  UNION ALL SELECT 'crash_charges', 'repeated_row', (SELECT sum(_n - 1) FROM charges_d)
  UNION ALL SELECT 'crash_charges', 'missing_unit', (SELECT count(*) FROM crash_charges x
      WHERE x.CRASH_ID IS NOT NULL AND x.UNIT_NBR IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
  UNION ALL SELECT 'crash_damages', 'null_crash_id', (SELECT count(*) FROM crash_damages WHERE CRASH_ID IS NULL)
  UNION ALL SELECT 'crash_damages', 'repeated_row', (SELECT sum(_n - 1) FROM damages_d)
  UNION ALL SELECT 'driver_endorsements', 'null_crash_id', (SELECT count(*) FROM driver_endorsements WHERE CRASH_ID IS NULL)
  UNION ALL SELECT 'driver_endorsements', 'repeated_row', (SELECT sum(_n - 1) FROM endorsements_d)
  UNION ALL SELECT 'driver_endorsements', 'missing_unit', (SELECT count(*) FROM driver_endorsements x
      WHERE x.CRASH_ID IS NOT NULL AND x.UNIT_NBR IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
  UNION ALL SELECT 'driver_restrictions', 'null_crash_id', (SELECT count(*) FROM driver_restrictions WHERE CRASH_ID IS NULL)
  UNION ALL SELECT 'driver_restrictions', 'repeated_row', (SELECT sum(_n - 1) FROM restrictions_d)
  UNION ALL SELECT 'driver_restrictions', 'missing_unit', (SELECT count(*) FROM driver_restrictions x
      WHERE x.CRASH_ID IS NOT NULL AND x.UNIT_NBR IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR))
)
SELECT table_name, rule, CAST(coalesce(n, 0) AS BIGINT) AS rows FROM checks
