-- The latest detail of each contract.
-- uses: latest_calls
SELECT empresa, chave, status, json_extract(body, '$.contratoCadastro') AS contract
FROM latest_calls
WHERE chamada = 'ConsultarContrato'
