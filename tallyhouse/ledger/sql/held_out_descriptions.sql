-- The descriptions and groups on which suggestions are tested.
SELECT descricao, TRY_CAST(split_part(conta, '.', 2) AS INTEGER) AS grupo, count(*) AS linhas
FROM st_relatorio_receita_despesa
WHERE descricao IS NOT NULL AND regexp_full_match(conta, '2(\.[0-9]{1,4}){2,}')
    AND TRY_CAST(regexp_extract(data, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) >= DATE '2023-01-01'
GROUP BY ALL
