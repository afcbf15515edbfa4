-- Positive charges above 50 times the lower median of their procedure and hospital.
SELECT transactionid, source_db, procedurecode, amount, usual_amount
FROM (SELECT transactionid, source_db, procedurecode, amount FROM silver_transactions WHERE amount > 0)
JOIN (SELECT source_db, procedurecode, min(amount) AS usual_amount
      FROM (SELECT source_db, procedurecode, amount,
                   cume_dist() OVER (PARTITION BY source_db, procedurecode ORDER BY amount) AS share
            FROM silver_transactions WHERE amount > 0)
      WHERE share >= 0.5 GROUP BY ALL) USING (source_db, procedurecode)
WHERE amount > 50 * usual_amount
