-- Each code split into root, month and year.
SELECT *, month_no IS NOT NULL AND contract_year IS NOT NULL AS is_well_formed,
       coalesce(root IN (SELECT symbol FROM products), false) AS is_followed
FROM (
    SELECT code, whole[:-6] AS root, whole[-5] AS month_code,
           nullif(instr('FGHJKMNQUVXZ', whole[-5]), 0)::INT AS month_no,
           CASE WHEN regexp_full_match(whole[-4:], '[0-9]{4}') THEN whole[-4:]::INT END AS contract_year
    FROM (SELECT code, CASE WHEN length(code) >= 6 THEN code END AS whole FROM contract_catalog)
)
