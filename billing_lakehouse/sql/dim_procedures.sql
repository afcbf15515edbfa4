-- The code list with a dense key per code text.
SELECT c.*, k.procedure_key FROM code_list c
LEFT JOIN (SELECT procedurecode, CAST(row_number() OVER (ORDER BY procedurecode) - 1 AS BIGINT) AS procedure_key
           FROM (SELECT DISTINCT procedurecode FROM code_list WHERE procedurecode IS NOT NULL)) k USING (procedurecode)
