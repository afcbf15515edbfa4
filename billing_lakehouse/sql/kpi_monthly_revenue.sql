-- Monthly revenue and the change from the previous month with rows.
SELECT month, revenue, CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS revenue_change
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM silver_transactions WHERE transaction_date IS NOT NULL GROUP BY 1)
