-- The departments, numbered by name.
SELECT rank() OVER (ORDER BY departamento NULLS LAST) AS id, departamento AS descricao
FROM view_empresas_vinculos
WHERE visao = 'responsaveis'
GROUP BY departamento
