-- The id of the first catalogue entry of each service code.
-- uses: latest_calls
SELECT
    empresa, chave AS codigo,
    CASE WHEN json_type(id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id AS BIGINT) END AS id_servico
FROM (SELECT *, json_extract(body, '$.cadastros[0].intListar.nCodServ') AS id FROM latest_calls)
WHERE chamada = 'ListarCadastroServico'
