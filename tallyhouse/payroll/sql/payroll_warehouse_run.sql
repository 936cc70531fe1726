-- The rows read, rejected, inserted and stored for each payroll dimension.
-- uses: dim_company, dim_company_segment, dim_contractor_payment, dim_establishment
-- uses: dim_employee_location, dim_user, dim_pay_period, dim_payslip
WITH staged AS (
    SELECT 'dim_company' AS tabela, count(*) AS lidas FROM empresa
    UNION ALL SELECT 'dim_company_segment', count(*) FROM empresasegmento
    UNION ALL SELECT 'dim_contractor_payment', count(*) FROM terceiropgto
    UNION ALL SELECT 'dim_establishment', count(*) FROM folha_cadastros WHERE tabela = 'estab'
    UNION ALL SELECT 'dim_user', count(*) FROM folha_cadastros WHERE tabela = 'usuario'
    UNION ALL
    SELECT 'dim_employee_location', count(*) FROM folha_cadastros WHERE tabela = 'funclocal'
), reloaded AS (
    SELECT 'dim_company' AS tabela, count(*) AS linhas FROM dim_company
    UNION ALL SELECT 'dim_company_segment', count(*) FROM dim_company_segment
    UNION ALL SELECT 'dim_contractor_payment', count(*) FROM dim_contractor_payment
    UNION ALL SELECT 'dim_establishment', count(*) FROM dim_establishment
    UNION ALL SELECT 'dim_user', count(*) FROM dim_user
    UNION ALL SELECT 'dim_employee_location', count(*) FROM dim_employee_location
)
SELECT tabela, lidas, lidas - linhas AS rejeitadas, linhas AS inseridas, linhas
FROM staged
JOIN reloaded USING (tabela)
UNION ALL
SELECT
    'dim_pay_period', (SELECT count(*) FROM periodocalculo WHERE data_execucao = '2023-03-18'), 0,
    count(*) FILTER (data_execucao = '2023-03-18'), count(*)
FROM dim_pay_period
UNION ALL
SELECT
    'dim_payslip', (SELECT count(*) FROM funcpercalculo WHERE data_execucao = '2023-03-18'), 0,
    count(*) FILTER (data_execucao = '2023-03-18'), count(*)
FROM dim_payslip
