-- The contractor payments, with amounts and rates as decimals.
SELECT * REPLACE (
    TRY_CAST(
        trim(regexp_extract(percgps, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(5, 2)
    ) AS percgps,
    TRY_CAST(
        trim(regexp_extract(acressat, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS acressat,
    TRY_CAST(
        trim(regexp_extract(valororigemgps, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS valororigemgps,
    TRY_CAST(
        trim(regexp_extract(valordeduzirinsscarne, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS valordeduzirinsscarne,
    TRY_CAST(
        trim(regexp_extract(faixairrf, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS faixairrf
)
FROM terceiropgto
