-- The outcome of every request.
-- uses: ledger_request_plan, parsed_reports, report_objects
WITH tries AS (
    SELECT id_condominio, dia, count(*) AS tentativas FROM relatorio_respostas GROUP BY ALL
), sizes AS (
    SELECT id_resposta, count(*) AS linhas FROM report_objects GROUP BY ALL
)
SELECT
    id_condominio, dia, coalesce(tentativas, 0) AS tentativas, status,
    CASE
        WHEN id_resposta IS NULL THEN 'missing'
        WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN inner_lists IS NULL THEN 'malformed'
        WHEN linhas IS NULL THEN 'empty'
        ELSE 'ok'
    END AS resultado,
    coalesce(linhas, 0) AS linhas
FROM ledger_request_plan
LEFT JOIN tries USING (id_condominio, dia)
LEFT JOIN (FROM parsed_reports WHERE latest) USING (id_condominio, dia)
LEFT JOIN sizes USING (id_resposta)
