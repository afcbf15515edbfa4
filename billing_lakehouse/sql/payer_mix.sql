-- Billed and paid per payor with its share of the hospital's billing.
SELECT source_db, payorid, billed, paid,
       100.0 * CAST(billed AS DOUBLE) / nullif(CAST(sum(billed) OVER (PARTITION BY source_db) AS DOUBLE), 0) AS billed_share
FROM (SELECT source_db, payorid, CAST(sum(amount) AS DECIMAL(38,2)) AS billed, CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid
      FROM silver_transactions GROUP BY 1, 2)
