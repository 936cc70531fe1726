-- The fact after the weekly run has replaced its window.
-- uses: fact_rows, fact_ledger
SELECT * FROM fact_ledger WHERE data NOT BETWEEN DATE '2023-01-19' AND DATE '2023-03-19'
UNION ALL
SELECT * EXCLUDE (run)
FROM fact_rows
WHERE run = 'weekly' AND data BETWEEN DATE '2023-01-19' AND DATE '2023-03-19'
