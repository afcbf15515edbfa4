-- Encounters whose every charge was first inserted within 30 days, per type and month.
SELECT encounter_type, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS encounters,
       count(last_arrival) AS charged_encounters,
       count(*) FILTER (last_arrival <= day + 30) AS complete_encounters,
       100.0 * count(*) FILTER (last_arrival <= day + 30) / count(*) AS complete_share
FROM (SELECT source_db, EncounterID, min(EncounterDate) AS day,
             min(EncounterType) FILTER (EncounterDate = first_day) AS encounter_type
      FROM (SELECT *, min(EncounterDate) OVER (PARTITION BY source_db, EncounterID) AS first_day FROM encounters)
      GROUP BY ALL)
LEFT JOIN (SELECT source_db, EncounterID, max(arrived) AS last_arrival
           FROM (SELECT source_db, EncounterID, TransactionID, min(InsertDate) AS arrived
                 FROM billing_transactions GROUP BY ALL) GROUP BY ALL) USING (source_db, EncounterID)
GROUP BY ALL
