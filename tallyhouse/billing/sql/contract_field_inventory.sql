-- Every path and type of scalar in the contract documents.
WITH bodies AS (
    SELECT id_resposta, CASE WHEN json_valid(corpo) THEN corpo END AS body
    FROM contratos_respostas
    WHERE chamada = 'ConsultarContrato' AND status = 200
)
SELECT
    regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS caminho,
    CASE node.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS tipo,
    count(*) AS valores,
    count(DISTINCT id_resposta) AS respostas
FROM bodies, json_tree(body) AS node
WHERE json_type(body) = 'OBJECT' AND node.type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
