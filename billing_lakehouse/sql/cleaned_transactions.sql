-- Cleaned charge lines: text codes with their description, decimal money,
-- a transaction date and the cross-hospital patient id.
SELECT t.TransactionID AS transactionid, t.EncounterID AS encounterid, t.PatientID AS patientid,
       t.ProviderID AS providerid, t.DeptID AS deptid, t.VisitDate AS visitdate,
       t.ServiceDate AS servicedate, t.PaidDate AS paiddate, t.VisitType AS visittype,
       CASE WHEN t.Amount IS NULL OR isnan(t.Amount) THEN 0::DECIMAL(18,2)
            ELSE coalesce(try_cast(t.Amount AS DECIMAL(18,2)), 0::DECIMAL(18,2)) END AS amount,
       t.AmountType AS amounttype,
       CASE WHEN t.PaidAmount IS NULL OR isnan(t.PaidAmount) THEN 0::DECIMAL(18,2)
            ELSE coalesce(try_cast(t.PaidAmount AS DECIMAL(18,2)), 0::DECIMAL(18,2)) END AS paidamount,
       t.ClaimID AS claimid, t.PayorID AS payorid,
       CAST(t.ProcedureCode AS VARCHAR) AS procedurecode,
       t.ICDCode AS icdcode, t.LineOfBusiness AS lineofbusiness, t.MedicaidID AS medicaidid,
       t.MedicareID AS medicareid, t.InsertDate AS insertdate, t.ModifiedDate AS modifieddate,
       t.source_db,
       CAST(t.ServiceDate AS TIMESTAMP) AS transaction_date,
       c.cpt_description, c.cpt_category,
       t.PatientID || '_' || t.source_db AS unified_patient_id
FROM billing_transactions t
LEFT JOIN code_text c ON c.procedurecode = CAST(t.ProcedureCode AS VARCHAR)
