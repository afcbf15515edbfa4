-- Cleaned claim rows: hospital from the file manifest, parsed claim date,
-- decimal amounts, stripped codes with their description.
SELECT claimid, patientid, encounterid, providerid, procedurecode,
       coalesce(
         CASE WHEN regexp_matches(claimdate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$') THEN
           try(make_timestamp(
             CAST(regexp_extract(claimdate, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT),
             CAST(regexp_extract(claimdate, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT),
             CAST(regexp_extract(claimdate, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT),
             coalesce(try_cast(regexp_extract(claimdate, ' ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 1) AS BIGINT), 0),
             coalesce(try_cast(regexp_extract(claimdate, ' ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 2) AS BIGINT), 0),
             coalesce(try_cast(regexp_extract(claimdate, ' ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 3) AS DOUBLE), 0))) END,
         CASE WHEN regexp_matches(claimdate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN
           try(make_timestamp(
             CAST(regexp_extract(claimdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS BIGINT),
             CAST(regexp_extract(claimdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS BIGINT),
             CAST(regexp_extract(claimdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS BIGINT), 0, 0, 0)) END,
         CASE WHEN regexp_matches(claimdate, '^[0-9]{8}$') THEN
           try(make_timestamp(CAST(substr(claimdate, 1, 4) AS BIGINT), CAST(substr(claimdate, 5, 2) AS BIGINT),
                              CAST(substr(claimdate, 7, 2) AS BIGINT), 0, 0, 0)) END
       ) AS claim_date,
       coalesce(try_cast(regexp_replace(amountclaimed, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amountclaimed,
       coalesce(try_cast(regexp_replace(amountapproved, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amountapproved,
       claimstatus, insurancecompany, payorid, source_file, source_db,
       c.cpt_description, c.cpt_category,
       patientid || '_' || source_db AS unified_patient_id
FROM (
  SELECT cl.ClaimID AS claimid, cl.PatientID AS patientid, cl.EncounterID AS encounterid,
         cl.ProviderID AS providerid,
         regexp_replace(cl.ProcedureCode, '^\s+|\s+$', '', 'g') AS procedurecode,
         cl.ClaimDate AS claimdate, cl.AmountClaimed AS amountclaimed,
         cl.AmountApproved AS amountapproved, cl.ClaimStatus AS claimstatus,
         cl.InsuranceCompany AS insurancecompany, cl.PayorID AS payorid, cl.source_file,
         f.source_db
  FROM claims cl LEFT JOIN claim_files f ON f.source_file = cl.source_file
) x
LEFT JOIN code_text c USING (procedurecode)
