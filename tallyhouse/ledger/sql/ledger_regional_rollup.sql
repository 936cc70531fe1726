-- Monthly expense per city, per state and in total.
-- uses: ledger_entries
WITH places AS (
    SELECT DISTINCT ON (id_condominio)
        id_condominio_cond AS id_condominio,
        upper(trim(st_uf_uf, ' ')) AS uf,
        upper(trim(st_cidade_cond, ' ')) AS cidade
    FROM st_condominio
    ORDER BY id_condominio, uf NULLS LAST, cidade NULLS LAST
), placed AS (
    FROM ledger_entries LEFT JOIN places USING (id_condominio) WHERE conta = '2'
)
SELECT
    mes, 'cidade' AS nivel, uf, cidade,
    sum(amount) AS despesa, count(DISTINCT id_condominio) AS condominios
FROM placed GROUP BY mes, uf, cidade
UNION ALL
SELECT mes, 'uf', uf, NULL, sum(amount), count(DISTINCT id_condominio) FROM placed GROUP BY mes, uf
UNION ALL
SELECT mes, 'total', NULL, NULL, sum(amount), count(DISTINCT id_condominio) FROM placed GROUP BY mes
