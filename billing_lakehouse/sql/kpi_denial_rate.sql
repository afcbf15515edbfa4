-- Percent of claim rows whose raw status is exactly 'Denied'.
SELECT CAST(100.0 * count(*) FILTER (WHERE claimstatus = 'Denied') AS DOUBLE) / nullif(count(*), 0) AS denial_rate
FROM silver_claims
