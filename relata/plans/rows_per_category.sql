-- Rows, distinct listings and sales per folded category, NULL being one category.
SELECT min(Publicacion_Rubro_Descripcion) AS category,
       count(*) AS rows,
       count(DISTINCT Publicacion_Cod) AS listings,
       count(Cli_Dni) AS sales
FROM maestra
GROUP BY lower(rtrim(Publicacion_Rubro_Descripcion))
