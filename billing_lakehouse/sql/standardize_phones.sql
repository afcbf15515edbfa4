-- Phone numbers as +91- and the last ten digits.
SELECT patientid, source_db, phone AS phone_raw,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
            THEN '+91-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS phone_std
FROM patient_rows
