-- First denial, first later row and last outcome of every denied claim, per payor.
, dated AS (
  SELECT source_db, claimid, CAST(claim_date AS DATE) AS day, coalesce(lower(trim(claimstatus)), '') AS status, payorid
  FROM silver_claims WHERE source_db IS NOT NULL AND claim_date IS NOT NULL),
spans AS (
  SELECT source_db, claimid, min(day) FILTER (status = 'denied') AS denied_on, max(day) AS last_day FROM dated GROUP BY ALL),
outcomes AS (
  SELECT source_db, claimid, denied_on,
         min(payorid) FILTER (status = 'denied' AND day = denied_on) AS payorid,
         min(day) FILTER (day > denied_on) AS again,
         bool_or(day = last_day AND status = 'approved') AS approved
  FROM dated JOIN spans USING (source_db, claimid) WHERE denied_on IS NOT NULL GROUP BY ALL)
SELECT payorid, count(*) AS denied_claims, count(again) AS resubmitted_claims,
       avg(again - denied_on) AS avg_days,
       100.0 * count(*) FILTER (again IS NOT NULL AND approved) / nullif(count(again), 0) AS approved_share
FROM outcomes GROUP BY payorid
