-- The 30 features in order, with their column names and their names in files and messages.
SELECT
    no::INT AS feature_no,
    CASE no WHEN 0 THEN 'elapsed_s' WHEN 29 THEN 'amount' ELSE 'v' || no END AS feature_name,
    CASE no WHEN 0 THEN 'Time' WHEN 29 THEN 'Amount' ELSE 'V' || no END AS wire_name
FROM range(30) AS numbers(no)
