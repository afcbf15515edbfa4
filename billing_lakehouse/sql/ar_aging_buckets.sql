-- Open receivables per hospital by age bucket at 2025-01-01.
SELECT source_db,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE '121+' END AS bucket,
       CAST(sum(amount - paidamount) AS DECIMAL(38,2)) AS open_balance, CAST(count(*) AS BIGINT) AS open_lines
FROM (SELECT *, datediff('day', servicedate, DATE '2025-01-01') AS age FROM silver_transactions)
WHERE amount - paidamount > 0 AND servicedate IS NOT NULL GROUP BY 1, 2
