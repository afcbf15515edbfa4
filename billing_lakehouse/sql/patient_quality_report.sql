-- Data-quality counts per hospital's patient export.
SELECT r.source_db, rows, bad_dob, unknown_gender, bad_phone, bad_email, coalesce(repeated_ids, 0) AS repeated_ids
FROM (SELECT source_db, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE dob_ts IS NULL) AS BIGINT) AS bad_dob,
             CAST(count(*) FILTER (WHERE NOT (upper(coalesce(gender, '')) IN ('M', 'MALE', 'F', 'FEMALE'))) AS BIGINT) AS unknown_gender,
             CAST(count(*) FILTER (WHERE phone IS NULL OR length(regexp_replace(phone, '[^0-9]', '', 'g')) < 10) AS BIGINT) AS bad_phone,
             CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false)) AS BIGINT) AS bad_email
      FROM birth_dates GROUP BY 1) r
LEFT JOIN (SELECT source_db, CAST(count(*) AS BIGINT) AS repeated_ids
           FROM (SELECT source_db, patientid FROM patient_rows WHERE patientid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
           GROUP BY 1) d ON d.source_db = r.source_db
