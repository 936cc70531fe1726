-- Every unit in each of twelve months, with its employees, its payments and what it bills.
-- uses: contract_note_audit, billable_employees
WITH members AS (
    SELECT DISTINCT
        nomeempresa AS cliente, contrato, cnpj, codigosegmento AS segmento, codigoempresa,
        CAST(month AS DATE) AS mes
    FROM contract_note_audit
    JOIN empresa USING (codigoempresa),
        generate_series(DATE '2022-03-01', DATE '2023-02-01', INTERVAL 1 MONTH) AS months(month)
    WHERE problema <> 'rejected'
), activity AS (
    SELECT codigoempresa, mes, codigofunccontr AS employee, NULL AS payment FROM billable_employees
    UNION ALL
    SELECT codigoempresa, compet, NULL, CAST(codigoterc AS VARCHAR) || seq FROM terceiropgto
), counted AS (
    SELECT
        cliente, contrato, cnpj, segmento, mes,
        count(DISTINCT employee) AS employees, count(DISTINCT payment) AS payments
    FROM members
    LEFT JOIN activity USING (codigoempresa, mes)
    GROUP BY ALL
)
SELECT
    *,
    CASE segmento WHEN 19 THEN 'tenant_a' ELSE 'tenant_b' END AS empresa,
    CASE segmento
        WHEN 19 THEN greatest(2, employees + payments)
        WHEN 14 THEN greatest(2, employees) + greatest(2, payments)
        WHEN 17 THEN greatest(1, employees) + greatest(1, payments)
        WHEN 18 THEN employees + payments
    END AS billed
FROM counted
