-- One receipt per contract to update.
-- uses: outbox_contracts, latest_calls
SELECT
    empresa, id_contrato, folhas, status AS status_http, status IS NOT DISTINCT FROM 200 AS aceito
FROM outbox_contracts
LEFT JOIN (FROM latest_calls WHERE chamada = 'UpsertContrato') USING (empresa, chave)
