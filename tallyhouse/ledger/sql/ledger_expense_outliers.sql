-- The months more than six median absolute deviations from their series' median.
-- uses: ledger_entries
WITH totals AS (
    SELECT id_condominio, grupo, mes, sum(amount) AS total
    FROM ledger_entries
    WHERE grupo IS NOT NULL AND dia < DATE '2023-03-01'
    GROUP BY ALL
), centred AS (
    SELECT *, median(total) OVER series AS middle
    FROM totals
    WINDOW series AS (PARTITION BY id_condominio, grupo)
    QUALIFY count(*) OVER series >= 6
), spread AS (
    SELECT *, median(abs(total - middle)) OVER (PARTITION BY id_condominio, grupo) AS deviation
    FROM centred
)
SELECT
    id_condominio, grupo, mes, total,
    CAST(middle AS DOUBLE) AS mediana, CAST(deviation AS DOUBLE) AS desvio
FROM spread
WHERE deviation > 0 AND abs(total - middle) > 6 * deviation
