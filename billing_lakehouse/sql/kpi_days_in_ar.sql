-- Open balance over mean daily billing per hospital.
SELECT source_db, open_balance, span_days,
       CAST(open_balance AS DOUBLE) / nullif(CAST(billed AS DOUBLE) / span_days, 0) AS days_in_ar
FROM (SELECT source_db,
             CAST(sum(greatest(amount - paidamount, 0)) AS DECIMAL(38,2)) AS open_balance,
             CAST(datediff('day', min(servicedate), max(servicedate)) + 1 AS INTEGER) AS span_days,
             sum(amount) AS billed
      FROM silver_transactions GROUP BY source_db)
