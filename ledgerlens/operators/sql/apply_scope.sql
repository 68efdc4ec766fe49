-- Companies active in the ledger or purchasing up to 2024-12-31, and whether in scope.
SELECT trim(c.company) AS company,
       trim(c.company) IN (SELECT trim(company) FROM doc_headers WHERE posting_date <= DATE '2024-12-31') AS in_ledger,
       trim(c.company) IN (SELECT trim(company) FROM po_lines WHERE po_date <= DATE '2024-12-31') AS in_purchasing,
       c.productive AND (trim(c.company) IN (SELECT trim(company) FROM doc_headers WHERE posting_date <= DATE '2024-12-31')
                         OR trim(c.company) IN (SELECT trim(company) FROM po_lines WHERE po_date <= DATE '2024-12-31')) AS in_scope
FROM companies c
