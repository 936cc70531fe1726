-- The staged lines with a property, a real date and a numeric amount.
SELECT
    id_condominio, conta, descricao,
    TRY_CAST(regexp_extract(data, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS dia,
    CAST(date_trunc('month', dia) AS DATE) AS mes,
    TRY_CAST(
        trim(regexp_extract(valor, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(38, 10)
    ) AS amount,
    TRY_CAST(regexp_extract(conta, '^2\.([0-9]{1,4})$', 1) AS INTEGER) AS grupo
FROM st_relatorio_receita_despesa
WHERE id_condominio IS NOT NULL AND dia IS NOT NULL AND amount IS NOT NULL
