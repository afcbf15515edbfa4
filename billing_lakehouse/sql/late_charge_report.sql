-- Charges entered more than five days after their service month closed.
SELECT source_db, CAST(date_trunc('month', ServiceDate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(amt) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_amount
FROM (SELECT *, InsertDate > last_day(ServiceDate) + INTERVAL 5 DAY AS late,
             CASE WHEN Amount IS NULL OR isnan(Amount) THEN 0::DECIMAL(18,2) ELSE CAST(Amount AS DECIMAL(18,2)) END AS amt
      FROM billing_transactions WHERE ServiceDate IS NOT NULL)
GROUP BY 1, 2
