-- Distinct patients and revenue per raw line of business.
SELECT lineofbusiness, CAST(count(DISTINCT unified_patient_id) AS BIGINT) AS patients,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM silver_transactions GROUP BY lineofbusiness
