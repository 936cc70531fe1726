-- The payslips that arrived and those that were stored, per extract and company.
-- uses: dim_payslip
SELECT
    data_execucao, codigoempresa,
    count(*) FILTER (NOT kept) AS recebidas, count(*) FILTER (kept) AS inseridas
FROM (
    SELECT data_execucao, codigoempresa, false AS kept FROM funcpercalculo
    UNION ALL
    SELECT data_execucao, codigoempresa, true FROM dim_payslip
)
GROUP BY ALL
