-- The memberships, with their start and end as dates.
SELECT * REPLACE (
    CAST(datainiciosegmento AS DATE) AS datainiciosegmento,
    CAST(datafimsegmento AS DATE) AS datafimsegmento
)
FROM empresasegmento
