-- The procedure-code list with renamed columns and a stripped text code.
SELECT regexp_replace(cpt_code, '^\s+|\s+$', '', 'g') AS procedurecode,
       procedure_code_category,
       procedure_code_description AS procedure_description,
       code_status
FROM cpt_codes
