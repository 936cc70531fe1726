-- Answers and failures per API and five minutes.
SELECT
    origem, time_bucket(INTERVAL 5 MINUTE, recebido_em) AS inicio, count(*) AS respostas,
    count(*) FILTER (status IS DISTINCT FROM 200) AS falhas,
    count(*) FILTER (status IS NULL) AS sem_status, falhas / respostas AS taxa_falhas
FROM (
    SELECT 'ledger' AS origem, recebido_em, status FROM relatorio_respostas
    UNION ALL
    SELECT 'billing', recebido_em, status FROM contratos_respostas
)
GROUP BY origem, inicio
