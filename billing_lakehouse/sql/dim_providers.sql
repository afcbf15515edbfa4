-- Provider rows with a dense key per provider id.
SELECT p.*, k.provider_key FROM (SELECT DISTINCT ProviderID AS providerid, FirstName AS firstname, LastName AS lastname,
       Specialization AS specialization, DeptID AS deptid, NPI AS npi, source_db FROM providers) p
LEFT JOIN (SELECT providerid, CAST(row_number() OVER (ORDER BY providerid) - 1 AS BIGINT) AS provider_key
           FROM (SELECT DISTINCT ProviderID AS providerid FROM providers WHERE ProviderID IS NOT NULL)) k USING (providerid)
