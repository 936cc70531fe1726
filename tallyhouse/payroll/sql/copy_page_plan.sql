-- The pages of each large table, found by numbering all of its rows.
WITH stacked AS (
    SELECT 'empresasegmento' AS tabela, codigoempresa FROM empresasegmento
    UNION ALL SELECT 'periodocalculo', codigoempresa FROM periodocalculo
    UNION ALL SELECT 'funcpercalculo', codigoempresa FROM funcpercalculo
    UNION ALL SELECT 'terceiropgto', codigoempresa FROM terceiropgto
), numbered AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY tabela) AS size,
        row_number() OVER (PARTITION BY tabela ORDER BY codigoempresa NULLS LAST) - 1 AS place
    FROM stacked
), names AS (
    SELECT unnest(['empresasegmento', 'periodocalculo', 'funcpercalculo', 'terceiropgto']) AS tabela
)
SELECT
    tabela,
    CASE WHEN size >= 300000 THEN place // 50000 + 1 ELSE 1 END AS pagina,
    coalesce(size, 0) AS total,
    coalesce(min(place), 0) AS deslocamento,
    count(place) AS linhas,
    min(codigoempresa) AS menor_empresa,
    max(codigoempresa) AS maior_empresa
FROM names
LEFT JOIN numbered USING (tabela)
GROUP BY ALL
