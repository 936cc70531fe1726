-- The lines of the newest usable answer for each property and day.
-- uses: parsed_reports, report_objects
SELECT
    id_condominio, dia, id_resposta,
    line ->> 'conta' AS conta, line ->> 'descricao' AS descricao, line ->> 'valor' AS valor
FROM report_objects
WHERE id_resposta IN (
    SELECT max(id_resposta) FROM parsed_reports
    WHERE inner_lists IS NOT NULL
    GROUP BY id_condominio, dia
)
