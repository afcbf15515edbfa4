-- Claim rows per claim month and raw status.
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, claimstatus, CAST(count(*) AS BIGINT) AS claim_count
FROM silver_claims GROUP BY 1, 2
