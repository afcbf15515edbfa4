-- One description and category per listed code: the smallest present
-- description and its category win.
SELECT procedurecode, procedure_description AS cpt_description, procedure_code_category AS cpt_category
FROM (SELECT *, row_number() OVER (PARTITION BY procedurecode
             ORDER BY procedure_description ASC NULLS LAST, procedure_code_category ASC NULLS FIRST) AS rn
      FROM code_list WHERE procedurecode IS NOT NULL)
WHERE rn = 1
