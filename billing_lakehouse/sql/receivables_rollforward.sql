-- Every month between a hospital's first and last posting, with a running balance.
SELECT source_db, month, CAST(balance - charges - adjustments + paid AS DECIMAL(38,2)) AS opening_balance,
       charges, adjustments, paid, balance AS closing_balance
FROM (
  SELECT m.source_db, m.month, CAST(coalesce(sum(p.charge), 0) AS DECIMAL(38,2)) AS charges,
         CAST(coalesce(sum(p.adjustment), 0) AS DECIMAL(38,2)) AS adjustments, CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS paid,
         CAST(sum(coalesce(sum(p.charge), 0) + coalesce(sum(p.adjustment), 0) - coalesce(sum(p.paid), 0))
              OVER (PARTITION BY m.source_db ORDER BY m.month) AS DECIMAL(38,2)) AS balance
  FROM (SELECT source_db, CAST(unnest(generate_series(date_trunc('month', min(least(insertdate, coalesce(paiddate, insertdate)))),
               max(greatest(insertdate, coalesce(paiddate, insertdate))), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM silver_transactions GROUP BY source_db) m
  LEFT JOIN (
    SELECT source_db, CAST(date_trunc('month', insertdate) AS DATE) AS month,
           CASE WHEN amounttype IS DISTINCT FROM 'Adjustment' THEN amount END AS charge,
           CASE WHEN amounttype = 'Adjustment' THEN amount END AS adjustment, NULL AS paid
    FROM silver_transactions
    UNION ALL
    SELECT source_db, CAST(date_trunc('month', coalesce(paiddate, insertdate)) AS DATE), NULL, NULL, paidamount FROM silver_transactions
  ) p USING (source_db, month)
  GROUP BY m.source_db, m.month)
