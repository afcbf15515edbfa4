-- Positive open balances of services more than 365 days before 2025-01-01.
SELECT source_db, CAST(sum(amount - paidamount) AS DECIMAL(38,2)) AS write_off_amount, CAST(count(*) AS BIGINT) AS write_off_lines
FROM silver_transactions
WHERE datediff('day', servicedate, DATE '2025-01-01') > 365 AND amount - paidamount > 0
GROUP BY source_db
