-- Birth dates read only when written exactly as yyyy-M-d.
SELECT patientid, source_db, dob AS dob_raw,
       CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
         try(make_date(CAST(split_part(dob, '-', 1) AS BIGINT), CAST(split_part(dob, '-', 2) AS BIGINT), CAST(split_part(dob, '-', 3) AS BIGINT))) END AS dob
FROM patient_rows
