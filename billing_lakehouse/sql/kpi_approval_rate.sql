-- Percent of claim rows whose raw status is exactly 'Approved'.
SELECT CAST(100.0 * count(*) FILTER (WHERE claimstatus = 'Approved') AS DOUBLE) / nullif(count(*), 0) AS approval_rate
FROM silver_claims
