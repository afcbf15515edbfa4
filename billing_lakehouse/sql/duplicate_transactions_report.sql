-- Transactions with more than one row.
SELECT source_db, TransactionID, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       min(ModifiedDate) AS first_modified, max(ModifiedDate) AS last_modified
FROM (SELECT *, count(*) AS n FROM billing_transactions GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1
