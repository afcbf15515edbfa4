-- Rank a claim's rows by arrival and a charge line's versions by modification, then compare.
SELECT source_db, claimid, payorid, approved, paid, CAST(approved - paid AS DECIMAL(38,2)) AS shortfall
FROM (
  SELECT c.source_db, c.claimid, c.payorid, c.approved, CAST(coalesce(t.paid, 0) AS DECIMAL(38,2)) AS paid
  FROM (
    SELECT source_db, claimid, min(payorid) AS payorid, max(amountapproved) AS approved
    FROM (SELECT s.*, rank() OVER (PARTITION BY s.source_db, s.claimid ORDER BY f.received_at DESC) AS place
          FROM silver_claims s JOIN claim_files f USING (source_file) WHERE s.source_db IS NOT NULL)
    WHERE place = 1 AND lower(trim(claimstatus)) = 'approved'
    GROUP BY source_db, claimid) c
  LEFT JOIN (
    SELECT source_db, claimid, sum(paidamount) AS paid
    FROM (SELECT *, row_number() OVER (PARTITION BY source_db, claimid, transactionid ORDER BY modifieddate DESC, paidamount DESC) AS place
          FROM silver_transactions)
    WHERE place = 1
    GROUP BY source_db, claimid) t USING (source_db, claimid))
WHERE paid < approved
