-- The lines of the earlier and of the weekly run, typed, with the reason for rejecting any.
-- uses: report_lines
WITH lines AS (
    SELECT 'earlier' AS run, * FROM st_relatorio_receita_despesa
    UNION ALL
    SELECT 'weekly', * EXCLUDE (asked_id, asked_day) FROM report_lines
    WHERE asked_id IN (SELECT id_condominio_cond FROM st_condominio)
        AND asked_day BETWEEN DATE '2023-01-01' AND DATE '2023-03-19'
)
SELECT
    *,
    TRY_CAST(regexp_extract(data, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
    TRY_CAST(trim(regexp_extract(idplanocontas, '^ *[+-]?[0-9]+ *$')) AS INTEGER) AS chart,
    TRY_CAST(
        trim(regexp_extract(valor, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(38, 10)
    ) AS amount,
    string_split(conta, '.')[1:6] AS pieces,
    [TRY_CAST(trim(regexp_extract(piece, '^ *[+-]?[0-9]+ *$')) AS INTEGER) FOR piece IN pieces]
        AS levels,
    CASE
        WHEN data IS NULL THEN 'no_date'
        WHEN day IS NULL THEN 'bad_date'
        WHEN idplanocontas IS NOT NULL AND chart IS NULL THEN 'bad_chart'
        WHEN list_count(levels) < len([piece FOR piece IN pieces IF piece <> '']) THEN 'bad_account'
        WHEN valor IS NOT NULL AND amount IS NULL THEN 'bad_amount'
    END AS motivo
FROM lines
