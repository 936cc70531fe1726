-- The companies, with their images as bytes.
SELECT
    codigoempresa,
    CASE
        WHEN NOT starts_with(watermark, '\x') THEN encode(watermark)
        WHEN regexp_full_match(watermark[3:], '([0-9a-fA-F]{2})*') THEN unhex(watermark[3:])
    END AS marcadaguaempresa,
    nomeempresa,
    CASE
        WHEN NOT starts_with(logo, '\x') THEN encode(logo)
        WHEN regexp_full_match(logo[3:], '([0-9a-fA-F]{2})*') THEN unhex(logo[3:])
    END AS logotipoempresa
FROM (SELECT *, marcadaguaempresa AS watermark, logotipoempresa AS logo FROM empresa)
