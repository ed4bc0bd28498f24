-- Every charge row, unchanged: what reading a charges extract must give back.
SELECT * FROM crash_charges
