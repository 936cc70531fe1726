-- Per segment and month, members by their dates against members by having no end.
WITH standing AS (
    SELECT
        codigosegmento, codigoempresa, CAST(month AS DATE) AS mes,
        bool_or(
            coalesce(CAST(datainiciosegmento AS DATE) <= last_day(month), true)
            AND coalesce(CAST(datafimsegmento AS DATE) >= month, true)
        ) AS covered,
        bool_or(datafimsegmento IS NULL) AS billed
    FROM empresasegmento,
        generate_series(DATE '2022-03-01', DATE '2023-02-01', INTERVAL 1 MONTH) AS months(month)
    WHERE codigoempresa IS NOT NULL AND codigosegmento IS NOT NULL
    GROUP BY ALL
)
SELECT
    codigosegmento, mes,
    count(*) FILTER (covered) AS vigentes,
    count(*) FILTER (billed) AS abertas,
    count(*) FILTER (covered AND NOT billed) AS so_vigentes,
    count(*) FILTER (billed AND NOT covered) AS so_abertas
FROM standing
GROUP BY ALL
