-- The services, once per description.
-- uses: described_ids
SELECT DISTINCT id, descricao FROM described_ids WHERE dimensao = 'servico'
