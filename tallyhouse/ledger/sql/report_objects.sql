-- Every object of every usable report answer, with its position in its inner list from 1.
-- uses: parsed_reports
WITH lists AS (
    SELECT id_resposta, id_condominio, dia, latest, json_extract(unnest(inner_lists), '$[*]')
        AS objects
    FROM parsed_reports
)
SELECT * EXCLUDE (objects), unnest(objects) AS line, generate_subscripts(objects, 1) AS place
FROM lists
