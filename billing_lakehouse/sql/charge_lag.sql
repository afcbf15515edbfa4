-- Days from encounter to charge entry per hospital and encounter month.
SELECT t.source_db, CAST(date_trunc('month', e.d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS charges,
       avg(datediff('day', e.d, t.InsertDate))::DOUBLE AS avg_lag_days,
       CAST(count(*) FILTER (WHERE datediff('day', e.d, t.InsertDate) > 30) AS BIGINT) AS late_charges
FROM billing_transactions t
JOIN (SELECT source_db, EncounterID, min(EncounterDate) AS d FROM encounters GROUP BY 1, 2) e
  ON e.source_db = t.source_db AND e.EncounterID = t.EncounterID
GROUP BY 1, 2
