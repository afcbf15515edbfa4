-- One row per day on which a transaction or claim occurs.
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT CAST(CAST(d AS DATE) AS TIMESTAMP) AS date FROM (
        SELECT transaction_date AS d FROM silver_transactions UNION ALL SELECT claim_date FROM silver_claims)
      WHERE d IS NOT NULL)
