-- Each fact's first listed contract with its number, or the step at which the search failed.
-- uses: fact_candidates
WITH searched AS (
    SELECT
        empresa, cliente, contrato, cnpj, folhas_apuradas, list_status, list_type,
        bool_or(fetched AND number IS NULL) AS bad_detail,
        first(chave ORDER BY place) FILTER (number = contrato) AS found,
        first(complete ORDER BY place) FILTER (number = contrato) AS found_complete,
        count(place) FILTER (NOT fetched) AS detalhes_falhos
    FROM fact_candidates
    GROUP BY ALL
)
SELECT
    empresa, cliente, contrato, cnpj, folhas_apuradas,
    CASE
        WHEN list_status IS DISTINCT FROM 200 THEN 'list_contracts'
        WHEN list_type IS DISTINCT FROM 'ARRAY' OR bad_detail OR NOT found_complete THEN 'parse'
        WHEN found IS NULL THEN 'match_contract'
        ELSE 'matched'
    END AS etapa,
    CASE WHEN etapa = 'matched' THEN CAST(found AS BIGINT) END AS id_contrato,
    detalhes_falhos
FROM searched
