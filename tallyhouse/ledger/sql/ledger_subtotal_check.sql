-- The parents whose own total isn't that of the accounts directly below them.
-- uses: ledger_entries
WITH own AS (
    SELECT id_condominio, dia, conta, sum(amount) AS informado FROM ledger_entries GROUP BY ALL
), below AS (
    SELECT
        id_condominio, dia, regexp_replace(child.conta, '\.[0-9]+$', '') AS conta,
        sum(amount) AS soma_filhas, count(DISTINCT child.conta) AS filhas
    FROM ledger_entries AS child
    WHERE regexp_full_match(child.conta, '[0-9]+(\.[0-9]+)+')
    GROUP BY 1, 2, 3
)
SELECT id_condominio, dia, conta, informado, soma_filhas, filhas
FROM below
LEFT JOIN own USING (id_condominio, dia, conta)
WHERE informado IS DISTINCT FROM soma_filhas
