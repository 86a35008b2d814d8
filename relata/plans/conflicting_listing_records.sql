-- Listing codes whose listing columns or seller differ across rows.
WITH tuples AS (
    SELECT Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc,
           Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion,
           Publicacion_Visibilidad_Cod, Publ_Empresa_Cuit, Publ_Cli_Dni, count(*) AS k
    FROM maestra GROUP BY ALL
)
SELECT Publicacion_Cod AS code, count(*) AS variants, CAST(sum(k) AS BIGINT) AS rows
FROM tuples GROUP BY Publicacion_Cod HAVING count(*) > 1
