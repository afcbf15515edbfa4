-- Open balance per patient and its oldest open service date.
SELECT unified_patient_id, CAST(sum(amount - paidamount) AS DECIMAL(38,2)) AS open_balance,
       CAST(count(*) AS BIGINT) AS open_lines, min(servicedate) AS oldest_open_service
FROM silver_transactions WHERE unified_patient_id IS NOT NULL AND amount - paidamount > 0 GROUP BY 1
