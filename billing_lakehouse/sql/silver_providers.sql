-- Provider rows, lower-case names, fully equal rows once.
SELECT DISTINCT ProviderID AS providerid, FirstName AS firstname, LastName AS lastname, Specialization AS specialization,
       DeptID AS deptid, NPI AS npi, source_db FROM providers
