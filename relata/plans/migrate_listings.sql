-- Listings sold by companies, keeping source codes, with seller user and category resolved.
WITH users AS (
    WITH companies AS (
        SELECT replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', '') AS u FROM maestra WHERE Publ_Empresa_Razon_Social IS NOT NULL
    ), persons AS (
        SELECT replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', '') AS u FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION ALL
        SELECT replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', '') FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    ), batches AS (
        SELECT 1 AS batch, 'admin' AS u, 1 AS rol
        UNION ALL SELECT 2, min(u), 3 FROM companies GROUP BY lower(rtrim(u))
        UNION ALL SELECT 3, min(u), 2 FROM persons GROUP BY lower(rtrim(u))
    )
    SELECT row_number() OVER (ORDER BY batch, lower(rtrim(u)) NULLS LAST, u NULLS LAST) AS usua_id,
           u AS usua_username, batch, rol
    FROM batches
), categories AS (
    WITH names AS (
        SELECT min(Publicacion_Rubro_Descripcion) AS s, lower(rtrim(Publicacion_Rubro_Descripcion)) AS f
        FROM maestra GROUP BY 2
    )
    SELECT row_number() OVER (ORDER BY f ASC NULLS LAST) AS rubr_id, s AS rubr_descripcionCorta FROM names
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1),
category_keys AS (SELECT lower(rtrim(rubr_descripcionCorta)) AS k, min(rubr_id) AS id FROM categories GROUP BY 1),
listings AS (
    SELECT DISTINCT Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha,
           Publicacion_Fecha_Venc, Publicacion_Precio,
           CASE WHEN lower(rtrim(Publicacion_Tipo)) = 'compra inmediata' THEN 1 ELSE 2 END AS tipo,
           CASE WHEN lower(rtrim(Publicacion_Estado)) = 'publicada' THEN 1 ELSE 0 END AS estado,
           Publicacion_Visibilidad_Cod, Publ_Empresa_Razon_Social AS razon, Publicacion_Rubro_Descripcion AS rubro
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
)
SELECT DISTINCT CAST(Publicacion_Cod AS INTEGER) AS publ_id, Publicacion_Descripcion AS publ_descripcion,
       CAST(Publicacion_Stock AS INTEGER) AS publ_stock, Publicacion_Fecha AS publ_fechaInicio,
       Publicacion_Fecha_Venc AS publ_fechaVencimiento, Publicacion_Precio AS publ_precio,
       CAST(tipo AS INTEGER) AS publ_tipo, CAST(estado AS INTEGER) AS publ_estado,
       CAST(Publicacion_Visibilidad_Cod AS INTEGER) AS publ_idVisibilidad,
       CAST(user_keys.id AS INTEGER) AS publ_idUsuario, CAST(category_keys.id AS INTEGER) AS publ_idRubro,
       true AS publ_aceptaPreguntas
FROM listings
LEFT JOIN user_keys ON lower(rtrim(replace(substring(razon, 1, 50), 'º:', ''))) = user_keys.k
LEFT JOIN category_keys ON lower(rtrim(rubro)) = category_keys.k
