-- Ten codes with the highest billed revenue per hospital.
SELECT source_db, CAST(rank AS INTEGER) AS rank, procedurecode, billed FROM (
  SELECT *, row_number() OVER (PARTITION BY source_db ORDER BY billed DESC, procedurecode ASC) AS rank
  FROM (SELECT source_db, procedurecode, CAST(sum(amount) AS DECIMAL(38,2)) AS billed
        FROM silver_transactions WHERE procedurecode IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
