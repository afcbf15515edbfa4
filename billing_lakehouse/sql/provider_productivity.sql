-- Lines, billing, payment, patients and encounters per provider and month.
SELECT source_db, providerid, CAST(date_trunc('month', servicedate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(amount) AS DECIMAL(38,2)) AS billed, CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid,
       CAST(count(DISTINCT unified_patient_id) AS BIGINT) AS patients, CAST(count(DISTINCT encounterid) AS BIGINT) AS encounters
FROM silver_transactions WHERE servicedate IS NOT NULL GROUP BY 1, 2, 3
