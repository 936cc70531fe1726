-- The end of each chain of amendments, found by walking it link by link.
WITH RECURSIVE periods AS (
    SELECT
        [codigoempresa, codigopercalculo] AS node,
        min([codigoempresacompl, codigopercalccompl])
            FILTER (codigoempresacompl IS NOT NULL AND codigopercalccompl IS NOT NULL) AS link
    FROM periodocalculo
    WHERE data_execucao = DATE '2023-03-18'
        AND codigoempresa IS NOT NULL AND codigopercalculo IS NOT NULL
    GROUP BY ALL
), walk AS (
    SELECT node AS start, link AS here, [node] AS visited FROM periods WHERE link IS NOT NULL
    UNION ALL
    SELECT start, link, list_append(visited, here)
    FROM walk
    JOIN periods ON node = here
    WHERE link IS NOT NULL AND NOT list_contains(visited, here)
), ends AS (
    SELECT DISTINCT ON (start) * FROM walk ORDER BY len(visited) DESC
)
SELECT
    start[1] AS codigoempresa,
    start[2] AS codigopercalculo,
    CASE
        WHEN node IS NULL THEN 'dangling' WHEN link IS NULL THEN 'resolved' ELSE 'cycle'
    END AS situacao,
    CASE WHEN situacao = 'resolved' THEN here[1] END AS empresa_origem,
    CASE WHEN situacao = 'resolved' THEN here[2] END AS periodo_origem,
    CASE WHEN situacao = 'resolved' THEN CAST(len(visited) AS INTEGER) END AS passos
FROM ends
LEFT JOIN periods ON node = here
