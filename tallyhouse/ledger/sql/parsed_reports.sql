-- Every report answer, with its inner lists where it is usable, and whether it is the latest.
WITH parsed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(corpo) THEN corpo END AS body
    FROM relatorio_respostas
), listed AS (
    SELECT *, CASE
        WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN []
        WHEN json_type(body, '$[0].itens') = 'ARRAY'
            AND list_has_all(['ARRAY'], json_type(body, '$[0].itens[*]'))
            AND list_has_all(['OBJECT'], json_type(body, '$[0].itens[*][*]'))
            THEN json_extract(body, '$[0].itens[*]')
    END AS inner_lists
    FROM parsed
)
SELECT
    id_resposta, id_condominio, dia, status, inner_lists,
    id_resposta = max(id_resposta) OVER (PARTITION BY id_condominio, dia) AS latest
FROM listed
