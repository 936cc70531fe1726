-- Every property for every day of the fetched span.
SELECT
    id_condominio,
    CAST(day AS DATE) AS dia,
    format(
        'https://ledger.invalid/relatorio?idCondominio={0}&dtInicio={1}&dtFim={1}&agrupadoPorMes=0',
        id_condominio, strftime(day, '%m/%d/%Y')
    ) AS url
FROM (SELECT DISTINCT id_condominio_cond AS id_condominio FROM st_condominio),
    generate_series(DATE '2023-01-01', DATE '2023-03-19', INTERVAL 1 DAY) AS days(day)
