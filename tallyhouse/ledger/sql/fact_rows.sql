-- The accepted lines of both runs, in the columns of the fact.
-- uses: screened_lines
SELECT
    run, id_condominio, CAST(day AS TIMESTAMP) AS data, chart AS id_planoconta, conta AS id_conta,
    levels[1] AS conta_nivel_1, levels[2] AS conta_nivel_2, levels[3] AS conta_nivel_3,
    levels[4] AS conta_nivel_4, levels[5] AS conta_nivel_5, levels[6] AS conta_nivel_6,
    trim(descricao, ' ') AS descricao, amount AS valor
FROM screened_lines
WHERE motivo IS NULL
