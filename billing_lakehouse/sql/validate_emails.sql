-- Plausibly valid e-mail addresses.
SELECT patientid, source_db, email, coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) AS email_valid
FROM patient_rows
