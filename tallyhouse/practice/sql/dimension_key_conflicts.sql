-- The descriptions of each id that has several.
-- uses: described_ids
SELECT
    *,
    row_number() OVER (
        PARTITION BY dimensao, id ORDER BY linhas DESC, descricao NULLS LAST
    ) = 1 AS preferida
FROM (SELECT dimensao, id, descricao, count(*) AS linhas FROM described_ids GROUP BY ALL)
WHERE id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dimensao, id) > 1
