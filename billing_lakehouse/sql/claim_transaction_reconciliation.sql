-- Billed transaction totals against the largest claimed amount per claim.
SELECT coalesce(t.source_db, c.source_db) AS source_db, coalesce(t.claimid, c.claimid) AS claimid,
       CAST(coalesce(t.transaction_rows, 0) AS BIGINT) AS transaction_rows, t.billed,
       CAST(coalesce(c.claim_rows, 0) AS BIGINT) AS claim_rows, c.max_claimed,
       CAST(t.billed - c.max_claimed AS DECIMAL(38,2)) AS difference
FROM (SELECT source_db, claimid, count(*) AS transaction_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS billed
      FROM silver_transactions WHERE claimid IS NOT NULL GROUP BY 1, 2) t
FULL OUTER JOIN (SELECT source_db, claimid, count(*) AS claim_rows, max(amountclaimed) AS max_claimed
      FROM silver_claims WHERE source_db IS NOT NULL GROUP BY 1, 2) c
  ON t.source_db = c.source_db AND t.claimid = c.claimid
