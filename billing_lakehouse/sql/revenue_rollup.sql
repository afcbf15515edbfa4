-- Revenue rolled up from hospital, department and service year to the total.
SELECT CAST(CASE grouping(source_db, deptid, year(servicedate)) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       source_db, deptid, CAST(year(servicedate) AS INTEGER) AS year,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM silver_transactions GROUP BY ROLLUP (source_db, deptid, year(servicedate))
