-- What is cut from the note of each open billable membership, and the note's first fault.
WITH notes AS (
    SELECT
        codigoempresa, seq, codigosegmento, observacaosegmento AS note,
        strpos(note, 'Contrato:') AS number_at, strpos(note, ',') AS comma_at,
        strpos(note, 'CNPJ:') AS tax_id_at
    FROM empresasegmento
    WHERE codigosegmento IN (14, 17, 18, 19) AND datafimsegmento IS NULL
)
SELECT
    codigoempresa, seq, codigosegmento,
    CASE WHEN comma_at >= 10 THEN substr(note, number_at + 9, comma_at - 10) END AS contrato,
    CASE WHEN comma_at >= 10 THEN substr(note, tax_id_at + 5) END AS cnpj,
    CASE
        WHEN note IS NULL THEN 'missing'
        WHEN comma_at < 10 THEN 'rejected'
        WHEN number_at <> 1 THEN 'misplaced'
        WHEN tax_id_at = 0 THEN 'no_tax_id'
        WHEN regexp_matches(contrato, '^$|^ | $') OR regexp_matches(cnpj, '^$|[^0-9./-]')
            THEN 'stray_text'
        ELSE 'ok'
    END AS problema
FROM notes
