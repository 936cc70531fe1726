-- The lines that the earlier run's load of the fact quarantines.
-- uses: screened_lines
SELECT id_condominio, data, idplanocontas, conta, descricao, valor, motivo
FROM screened_lines
WHERE run = 'earlier' AND motivo IS NOT NULL
    AND (day IS NULL OR day BETWEEN DATE '2022-03-12' AND DATE '2023-03-12')
