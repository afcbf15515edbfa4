-- Encounters without any charge line.
SELECT source_db, EncounterID, min(EncounterDate) AS encounter_date,
       arg_min(ProviderID, (EncounterDate, ProviderID)) AS providerid
FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM billing_transactions t WHERE t.source_db = e.source_db AND t.EncounterID = e.EncounterID)
GROUP BY 1, 2
