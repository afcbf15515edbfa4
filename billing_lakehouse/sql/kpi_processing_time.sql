-- Mean days from service to payment per hospital.
SELECT source_db, avg(datediff('day', ServiceDate, PaidDate))::DOUBLE AS avg_days, CAST(count(*) AS BIGINT) AS rows
FROM billing_transactions WHERE ServiceDate IS NOT NULL AND PaidDate IS NOT NULL GROUP BY source_db
