-- The ten most frequent charge texts, numbered by count descending then text.
SELECT CAST(row_number() OVER (ORDER BY charges DESC, CHARGE ASC) AS INTEGER) AS position, CHARGE, charges
FROM (
  SELECT CHARGE, CAST(count(*) AS BIGINT) AS charges
  FROM crash_charges WHERE CHARGE IS NOT NULL GROUP BY CHARGE
)
ORDER BY charges DESC, CHARGE ASC
LIMIT 10
