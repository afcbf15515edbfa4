-- Total billed revenue.
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS total_revenue FROM silver_transactions
