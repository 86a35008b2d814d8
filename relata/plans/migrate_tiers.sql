-- Visibility tiers keyed by their source code; percentage and price land as the legacy load puts them.
SELECT CAST(Publicacion_Visibilidad_Cod AS INTEGER) AS visi_id, min(Publicacion_Visibilidad_Desc) AS visi_descripcion,
       Publicacion_Visibilidad_Porcentaje AS visi_precioPublicar, Publicacion_Visibilidad_Precio AS visi_precioVenta,
       CAST(0 AS DECIMAL(18, 2)) AS visi_precioEnvio
FROM maestra
GROUP BY Publicacion_Visibilidad_Cod, lower(rtrim(Publicacion_Visibilidad_Desc)), Publicacion_Visibilidad_Porcentaje,
         Publicacion_Visibilidad_Precio
