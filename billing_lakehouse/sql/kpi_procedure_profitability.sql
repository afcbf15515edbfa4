-- Billed, paid and paid ratio per procedure code.
SELECT procedurecode, max(cpt_description) AS cpt_description, CAST(sum(amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid,
       CAST(sum(paidamount) AS DOUBLE) / nullif(CAST(sum(amount) AS DOUBLE), 0) AS paid_ratio
FROM silver_transactions WHERE procedurecode IS NOT NULL GROUP BY 1
