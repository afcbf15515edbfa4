-- Patient rows with the birth date parsed from its three accepted layouts.
SELECT *,
  coalesce(
    CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      try(make_timestamp(CAST(split_part(dob, '-', 1) AS BIGINT), CAST(split_part(dob, '-', 2) AS BIGINT),
                         CAST(split_part(dob, '-', 3) AS BIGINT), 0, 0, 0)) END,
    CASE WHEN regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN
      try(make_timestamp(CAST(split_part(dob, '/', 3) AS BIGINT), CAST(split_part(dob, '/', 1) AS BIGINT),
                         CAST(split_part(dob, '/', 2) AS BIGINT), 0, 0, 0)) END,
    CASE WHEN regexp_matches(dob, '^[0-9]{8}$') THEN
      try(make_timestamp(CAST(substr(dob, 1, 4) AS BIGINT), CAST(substr(dob, 5, 2) AS BIGINT),
                         CAST(substr(dob, 7, 2) AS BIGINT), 0, 0, 0)) END
  ) AS dob_ts
FROM patient_rows
