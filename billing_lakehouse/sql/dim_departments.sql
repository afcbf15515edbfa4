-- Distinct department codes and names with a dense key per code.
SELECT deptid, name, CAST(dense_rank() OVER (ORDER BY deptid) - 1 AS BIGINT) AS department_key
FROM (SELECT DISTINCT DeptID AS deptid, Name AS name FROM departments)
