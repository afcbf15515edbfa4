-- Billed, paid, lines and service span per patient.
SELECT unified_patient_id, CAST(sum(amount) AS DECIMAL(38,2)) AS billed, CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid,
       CAST(count(*) AS BIGINT) AS lines, min(servicedate) AS first_service, max(servicedate) AS last_service
FROM silver_transactions WHERE unified_patient_id IS NOT NULL GROUP BY 1
