-- Categories: distinct folded names, smallest spelling, numbered in folded order with NULL last.
WITH categories AS (
    WITH names AS (
        SELECT min(Publicacion_Rubro_Descripcion) AS s, lower(rtrim(Publicacion_Rubro_Descripcion)) AS f
        FROM maestra GROUP BY 2
    )
    SELECT row_number() OVER (ORDER BY f ASC NULLS LAST) AS rubr_id, s AS rubr_descripcionCorta FROM names
)
SELECT CAST(rubr_id AS INTEGER) AS rubr_id, rubr_descripcionCorta, 'Sin Descripcion' AS rubr_descripcionLarga
FROM categories
