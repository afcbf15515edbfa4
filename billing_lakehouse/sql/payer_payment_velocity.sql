-- Paid lines, mean days to payment and lines paid within 30 and 90 days per payor.
SELECT source_db, payorid, CAST(count(*) AS BIGINT) AS paid_lines,
       avg(datediff('day', servicedate, paiddate))::DOUBLE AS avg_days_to_pay,
       CAST(count(*) FILTER (WHERE datediff('day', servicedate, paiddate) <= 30) AS BIGINT) AS paid_within_30,
       CAST(count(*) FILTER (WHERE datediff('day', servicedate, paiddate) <= 90) AS BIGINT) AS paid_within_90,
       CAST(sum(paidamount) AS DECIMAL(38,2)) AS paid_amount
FROM silver_transactions
WHERE servicedate IS NOT NULL AND paiddate IS NOT NULL AND paidamount > 0
GROUP BY 1, 2
