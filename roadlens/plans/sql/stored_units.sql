-- Every unit row, unchanged: what storing the units table must give back.
SELECT * FROM crash_units
