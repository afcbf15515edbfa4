-- Distinct patient ids (local id and hospital).
SELECT CAST(count(DISTINCT unified_patient_id) AS BIGINT) AS unique_patients FROM silver_patients
