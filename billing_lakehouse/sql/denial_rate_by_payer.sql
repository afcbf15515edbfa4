-- Share of claims finally denied, per payor of the final row.
SELECT PayorID, CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE st = 'Denied') AS BIGINT) AS denied,
       CAST(count(*) FILTER (WHERE st = 'Pending') AS BIGINT) AS pending,
       100.0 * count(*) FILTER (WHERE st = 'Denied') / nullif(count(*) - count(*) FILTER (WHERE st = 'Pending'), 0) AS denial_rate
FROM (SELECT PayorID,
             CASE WHEN ClaimStatus IS NULL THEN NULL
                  ELSE upper(substr(trim(ClaimStatus), 1, 1)) || lower(substr(trim(ClaimStatus), 2)) END AS st
      FROM (SELECT c.*, row_number() OVER (PARTITION BY f.source_db, c.ClaimID
                   ORDER BY f.received_at DESC NULLS LAST, c.source_file DESC NULLS LAST,
                            c.ClaimStatus DESC NULLS LAST, c.PayorID DESC NULLS LAST) AS rn
            FROM claims c JOIN claim_files f ON f.source_file = c.source_file)
      WHERE rn = 1)
GROUP BY 1
