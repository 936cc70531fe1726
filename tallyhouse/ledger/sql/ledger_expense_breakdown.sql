-- Each expense group's total, share and rank in a property's month.
-- uses: ledger_entries
WITH spellings AS (
    SELECT grupo, trim(descricao, ' ') AS label, count(*) AS uses
    FROM ledger_entries
    WHERE descricao IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT grupo, first(label ORDER BY uses DESC, label) AS descricao FROM spellings GROUP BY grupo
), totals AS (
    SELECT id_condominio, mes, grupo, sum(amount) AS total
    FROM ledger_entries
    WHERE grupo IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_condominio, mes, grupo, descricao, total,
    CAST(total AS DOUBLE) / nullif(sum(total) OVER (PARTITION BY id_condominio, mes), 0) AS fatia,
    CAST(rank() OVER (PARTITION BY id_condominio, mes ORDER BY total DESC) AS INTEGER) AS posicao
FROM totals
LEFT JOIN usual USING (grupo)
