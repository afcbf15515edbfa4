-- A person id per patient row from names and birth date.
SELECT patientid, source_db,
       md5(lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) || '_' || lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g'))
           || '_' || CASE WHEN dob IS NULL OR dob = '' THEN '' ELSE strftime(dob_ts, '%Y%m%d') END) AS person_id
FROM birth_dates
