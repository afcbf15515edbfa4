-- One row per hospital patient: the export row with the latest modification
-- date (ties go to the greatest remaining values), with parsed birth date,
-- standard gender and age at 2025-01-01.
SELECT patientid || '_' || source_db AS unified_patient_id, patientid, first_name, last_name,
       middlename, ssn, phone,
       CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
       dob_ts AS DOB,
       CAST(floor(datediff('day', CAST(dob_ts AS DATE), DATE '2025-01-01') / 365.25) AS INTEGER) AS age,
       address, modifieddate, source_db
FROM (
  SELECT *, row_number() OVER (PARTITION BY patientid, source_db
         ORDER BY modifieddate DESC NULLS LAST, patientid DESC NULLS LAST, first_name DESC NULLS LAST,
                  last_name DESC NULLS LAST, middlename DESC NULLS LAST, ssn DESC NULLS LAST,
                  phone DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST,
                  address DESC NULLS LAST) AS rn
  FROM birth_dates WHERE patientid IS NOT NULL
) WHERE rn = 1
