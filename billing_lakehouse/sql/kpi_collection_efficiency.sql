-- Paid as a percentage of billed per hospital.
SELECT source_db, billed, paid, 100.0 * CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) AS collection_rate
FROM (SELECT source_db, CAST(sum(amount) AS DECIMAL(38,2)) AS billed, CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid
      FROM silver_transactions GROUP BY source_db)
