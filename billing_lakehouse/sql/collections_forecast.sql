-- Payments to 2024-12-31 per service month, grown by the factors that earlier months show.
, charges AS (
  SELECT source_db, CAST(date_trunc('month', servicedate) AS DATE) AS month, paiddate, paidamount,
         datediff('month', servicedate, DATE '2024-12-31') AS age,
         greatest(datediff('month', servicedate, paiddate), 0) AS lag
  FROM silver_transactions WHERE servicedate <= DATE '2024-12-31'),
months AS (SELECT DISTINCT source_db, month, age FROM charges),
totals AS (
  SELECT m.source_db, m.month, m.age, k.lag,
         coalesce(sum(c.paidamount) FILTER (c.lag <= k.lag), 0)::DECIMAL(38,2) AS total
  FROM months m JOIN (SELECT unnest(range(0, 1200)) AS lag) k ON k.lag <= m.age
  LEFT JOIN (SELECT source_db, month, lag, sum(paidamount) AS paidamount FROM charges
             WHERE paiddate <= DATE '2024-12-31' GROUP BY ALL) c ON c.source_db = m.source_db AND c.month = m.month
  GROUP BY ALL),
factors AS (
  SELECT a.source_db, a.lag,
         CASE WHEN sum(a.total) = 0 THEN 1.0 ELSE sum(b.total)::DOUBLE / sum(a.total)::DOUBLE END AS factor
  FROM totals a JOIN totals b ON b.source_db = a.source_db AND b.month = a.month AND b.lag = a.lag + 1 GROUP BY ALL)
SELECT source_db, month, total AS paid_to_date,
       total::DOUBLE * coalesce((SELECT product(factor) FROM factors f WHERE f.source_db = t.source_db AND f.lag >= t.age), 1.0) AS expected_total
FROM totals t WHERE lag = age
