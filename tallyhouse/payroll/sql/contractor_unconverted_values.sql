-- The amounts and rates of contractor payments that are no plain decimal or don't fit.
SELECT codigoempresa, codigoterc, compet, seq, coluna, valor
FROM terceiropgto
UNPIVOT (valor FOR coluna IN (percgps, acressat, valororigemgps, valordeduzirinsscarne, faixairrf))
WHERE NOT regexp_full_match(valor, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
    OR TRY_CAST(valor AS DECIMAL(14, 2)) IS NULL
    OR (coluna = 'percgps' AND TRY_CAST(valor AS DECIMAL(5, 2)) IS NULL)
