-- Monthly revenue per hospital with a running total.
SELECT source_db, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY source_db ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT source_db, CAST(date_trunc('month', servicedate) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM silver_transactions WHERE servicedate IS NOT NULL GROUP BY 1, 2)
