-- Each tenant's counts of updated and failed rows.
-- uses: billing_audit
SELECT
    empresa,
    count(*) FILTER (status = 'updated') AS atualizados,
    CAST(coalesce(sum(folhas) FILTER (status = 'updated'), 0) AS BIGINT) AS folhas,
    count(*) FILTER (status = 'failed') AS falhas,
    falhas > 0 AS houve_falha
FROM billing_audit
GROUP BY empresa
