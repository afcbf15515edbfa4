-- Each claim's final status from its latest-received file; among rows tied
-- on arrival the greatest (file, status, payor, ...) tuple wins.
SELECT source_db, ClaimID,
       CASE WHEN ClaimStatus IS NULL THEN NULL
            ELSE upper(substr(trim(ClaimStatus), 1, 1)) || lower(substr(trim(ClaimStatus), 2)) END AS final_status,
       source_file AS final_file, submissions, rows
FROM (SELECT f.source_db, c.*, f.received_at,
             row_number() OVER w AS rn,
             count(DISTINCT c.source_file) OVER (PARTITION BY f.source_db, c.ClaimID) AS submissions,
             count(*) OVER (PARTITION BY f.source_db, c.ClaimID) AS rows
      FROM claims c JOIN claim_files f ON f.source_file = c.source_file
      WINDOW w AS (PARTITION BY f.source_db, c.ClaimID
                   ORDER BY f.received_at DESC NULLS LAST, c.source_file DESC NULLS LAST,
                            c.ClaimStatus DESC NULLS LAST, c.PayorID DESC NULLS LAST))
WHERE rn = 1
