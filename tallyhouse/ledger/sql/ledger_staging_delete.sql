-- The staged lines that don't belong to an inactive property.
SELECT *
FROM st_relatorio_receita_despesa
WHERE NOT EXISTS (
    FROM st_condominio WHERE id_condominio_cond = id_condominio AND fl_ativo_cond = '0'
)
