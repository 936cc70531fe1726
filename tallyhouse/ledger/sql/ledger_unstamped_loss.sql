-- The objects that aren't first in their inner list, per property and month.
-- uses: report_objects
WITH lines AS (
    SELECT *, line ->> 'data' AS own_day, line ->> 'valor' AS valor FROM report_objects WHERE latest
), typed AS (
    SELECT
        *,
        TRY_CAST(
            trim(regexp_extract(valor, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
            AS DECIMAL(38, 10)
        ) AS amount
    FROM lines
)
SELECT
    id_condominio,
    CAST(date_trunc('month', dia) AS DATE) AS mes,
    count(*) AS linhas,
    count(*) FILTER (place > 1) AS sem_carimbo,
    count(*) FILTER (place > 1 AND own_day IS NULL) AS sem_data,
    coalesce(sum(amount) FILTER (place > 1), 0) AS valor_sem_carimbo
FROM typed
GROUP BY ALL
