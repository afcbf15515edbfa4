-- The first broken validation rule of each transaction row, or null.
SELECT TransactionID, source_db,
  CASE WHEN PatientID IS NULL THEN 'missing_patient'
       WHEN ServiceDate IS NULL THEN 'missing_service_date'
       WHEN Amount IS NULL OR isnan(Amount) THEN 'bad_amount'
       WHEN NOT EXISTS (SELECT 1 FROM encounters e WHERE e.source_db = t.source_db AND e.EncounterID = t.EncounterID) THEN 'unknown_encounter'
       WHEN NOT EXISTS (SELECT 1 FROM code_list c WHERE c.procedurecode = CAST(t.ProcedureCode AS VARCHAR)) THEN 'unknown_procedure'
       WHEN PaidDate < ServiceDate THEN 'paid_before_service'
       WHEN Amount > 0 AND PaidAmount > Amount THEN 'overpaid'
  END AS reject_reason
FROM billing_transactions t
