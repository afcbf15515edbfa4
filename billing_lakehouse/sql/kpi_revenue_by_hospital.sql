-- Billed revenue per hospital.
SELECT source_db, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM silver_transactions GROUP BY source_db
