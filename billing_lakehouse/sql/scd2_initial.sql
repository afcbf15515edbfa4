-- The first history version of every patient at 2025-01-01.
SELECT unified_patient_id, first_name, last_name, DOB, gender, phone, age, source_db,
       CAST(row_number() OVER (ORDER BY unified_patient_id) - 1 AS BIGINT) AS patient_key,
       TIMESTAMP '2025-01-01 00:00:00' AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date, true AS is_current
FROM silver_patients
