-- The companies with work in the billing month and no open billable membership.
-- uses: billable_employees
WITH memberships AS (
    SELECT codigoempresa AS company, codigosegmento AS segment, datafimsegmento AS ended
    FROM empresasegmento
), billable AS (
    FROM memberships WHERE segment IN (14, 17, 18, 19)
), unbilled AS (
    SELECT
        codigoempresa, nomeempresa,
        (
            SELECT count(*) FROM billable_employees AS staff
            WHERE staff.codigoempresa = empresa.codigoempresa AND mes = DATE '2023-02-01'
        ) AS empregados,
        (
            SELECT count(DISTINCT codigoterc || '/' || seq) FROM terceiropgto AS paid
            WHERE paid.codigoempresa = empresa.codigoempresa AND compet = DATE '2023-02-01'
        ) AS pagamentos,
        CASE
            WHEN codigoempresa IN (
                SELECT company FROM memberships WHERE segment = 15 AND ended IS NULL
            ) THEN 'exempt'
            WHEN codigoempresa IN (SELECT company FROM billable WHERE ended >= DATE '2023-02-01')
                THEN 'ending'
            WHEN codigoempresa IN (SELECT company FROM billable) THEN 'closed'
            ELSE 'never_enrolled'
        END AS motivo
    FROM empresa
    WHERE NOT EXISTS (FROM billable WHERE company = codigoempresa AND ended IS NULL)
)
SELECT * FROM unbilled WHERE empregados > 0 OR pagamentos > 0
