-- The newest readable detail of each contract, and how many there were.
WITH details AS (
    SELECT
        *, json_extract(CASE WHEN json_valid(corpo) THEN corpo END, '$.contratoCadastro')
            AS contract
    FROM contratos_respostas
    WHERE chamada = 'ConsultarContrato' AND status = 200
)
SELECT
    empresa, chave, id_resposta, contract ->> '$.cabecalho.cNumCtr' AS contrato,
    CASE
        WHEN json_type(contract, '$.itensContrato') = 'ARRAY'
            THEN CAST(json_array_length(contract, '$.itensContrato') AS INTEGER)
    END AS itens,
    count(*) OVER versions AS versoes
FROM details
WHERE json_type(contract) = 'OBJECT'
WINDOW versions AS (PARTITION BY empresa, chave)
QUALIFY id_resposta = max(id_resposta) OVER versions
