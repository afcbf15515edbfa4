-- Settled claims, denials, denial rate and denied claimed amount per procedure code.
SELECT source_db, procedurecode, CAST(count(*) AS BIGINT) AS settled,
       CAST(count(*) FILTER (WHERE st = 'Denied') AS BIGINT) AS denied,
       CAST(sum(amt) FILTER (WHERE st = 'Denied') AS DECIMAL(38,2)) AS denied_claimed,
       100.0 * count(*) FILTER (WHERE st = 'Denied') / count(*) AS denial_rate
FROM (SELECT source_db, regexp_replace(ProcedureCode, '^\s+|\s+$', '', 'g') AS procedurecode,
             coalesce(try_cast(regexp_replace(AmountClaimed, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amt,
             CASE WHEN ClaimStatus IS NULL THEN NULL
                  ELSE upper(substr(trim(ClaimStatus), 1, 1)) || lower(substr(trim(ClaimStatus), 2)) END AS st
      FROM (SELECT f.source_db, c.*, row_number() OVER (PARTITION BY f.source_db, c.ClaimID
                   ORDER BY f.received_at DESC NULLS LAST, c.source_file DESC NULLS LAST,
                            c.ClaimStatus DESC NULLS LAST, c.PayorID DESC NULLS LAST,
                            c.InsuranceCompany DESC NULLS LAST, c.ProviderID DESC NULLS LAST,
                            c.ProcedureCode DESC NULLS LAST, c.AmountClaimed DESC NULLS LAST) AS rn
            FROM claims c JOIN claim_files f ON f.source_file = c.source_file)
      WHERE rn = 1)
WHERE st IN ('Denied', 'Approved')
GROUP BY 1, 2
