-- The latest answer to each billing call, with its body where that is JSON and the call succeeded.
SELECT
    empresa, chamada, chave, status,
    CASE WHEN status = 200 AND json_valid(corpo) THEN corpo END AS body
FROM contratos_respostas
QUALIFY id_resposta = max(id_resposta) OVER (PARTITION BY empresa, chamada, chave)
