-- Each fact of the month beside every contract listed for its tax id.
-- uses: billing_facts, latest_calls, contract_details
WITH lists AS (
    SELECT
        empresa, chave AS cnpj, status AS list_status,
        json_type(body, '$.contratoCadastro') AS list_type,
        json_extract(body, '$.contratoCadastro[*]') AS entries
    FROM latest_calls
    WHERE chamada = 'ListarContratos'
), listed AS (
    SELECT
        empresa, cnpj, place,
        entry ->> '$.cabecalho.nCodCtr' AS chave, entry ->> '$.cabecalho.cNumCtr' AS listed_number
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
)
SELECT
    empresa, cliente, contrato, cnpj, folhas_apuradas, list_status, list_type, place, chave,
    listed_number, status IS NOT DISTINCT FROM 200 AS fetched,
    contract ->> '$.cabecalho.cNumCtr' AS number,
    json_type(contract, '$.itensContrato') IS NOT DISTINCT FROM 'ARRAY'
        AND json_exists(contract, '$.infAdic') AS complete
FROM billing_facts
LEFT JOIN lists USING (empresa, cnpj)
LEFT JOIN listed USING (empresa, cnpj)
LEFT JOIN contract_details USING (empresa, chave)
WHERE data_inicial_folha = DATE '2023-02-01'
