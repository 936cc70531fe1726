-- The memberships with the date of their latest load.
SELECT *, DATE '2023-03-18' AS data_execucao FROM empresasegmento
