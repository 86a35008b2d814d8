-- Rows and rule-breaking rows of the sixteen tables; written when no table has a violation.
WITH "Funcionalidad" AS (SELECT 1 AS func_id, 'ABM de Rol' AS func_descripcion UNION ALL SELECT 2 AS func_id, 'ABM de Usuarios' AS func_descripcion UNION ALL SELECT 3 AS func_id, 'ABM de Rubro' AS func_descripcion UNION ALL SELECT 4 AS func_id, 'ABM de Visibilidad' AS func_descripcion UNION ALL SELECT 5 AS func_id, 'Generar Publicaciones' AS func_descripcion UNION ALL SELECT 6 AS func_id, 'Comprar-Ofertar' AS func_descripcion UNION ALL SELECT 7 AS func_id, 'Historial del cliente' AS func_descripcion UNION ALL SELECT 8 AS func_id, 'Calificar al Vendedor' AS func_descripcion UNION ALL SELECT 9 AS func_id, 'Consulta de Facturas' AS func_descripcion UNION ALL SELECT 10 AS func_id, 'Listado Estadistico' AS func_descripcion),
"Rol" AS (SELECT 1 AS rol_id, 'Administrador' AS rol_descripcion, true AS rol_habilitado UNION ALL SELECT 2 AS rol_id, 'Cliente' AS rol_descripcion, true AS rol_habilitado UNION ALL SELECT 3 AS rol_id, 'Empresa' AS rol_descripcion, true AS rol_habilitado),
"FuncionalidadRol" AS (SELECT func_id AS furo_idFuncionalidad, rol_id AS furo_idRol FROM "Funcionalidad", "Rol" WHERE rol_descripcion = 'Administrador' OR (rol_descripcion = 'Cliente' AND func_descripcion = 'Comprar-Ofertar') OR (rol_descripcion = 'Empresa' AND func_descripcion = 'Generar Publicaciones')),
"Usuario" AS (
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
)
SELECT CAST(usua_id AS INTEGER) AS usua_id, usua_username,
       '0x' || upper(substring(sha256(CASE WHEN batch = 1 THEN 'admin' ELSE 'password' END), 1, 32)) AS usua_password,
       TIMESTAMP '2017-01-01 00:00:00' AS usua_fechaCreacion, true AS usua_habilitado, CAST(rol AS INTEGER) AS usua_idRol,
       0 AS usua_intentosLogin
FROM users
),
"Domicilio" AS (
WITH addresses AS (
    WITH tuples AS (
        SELECT Cli_Dom_Calle AS c, Cli_Nro_Calle AS n, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto,
               Publ_Empresa_Cod_Postal
        FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
    ), merged AS (
        SELECT min({'c': c, 'd': d, 'z': z}) AS s, n, p
        FROM tuples GROUP BY lower(rtrim(c)), n, p, lower(rtrim(d)), lower(rtrim(z))
    ), converted AS (
        SELECT s.c AS domi_calle, n AS domi_nro,
               CASE WHEN s.z IS NULL THEN NULL WHEN trim(s.z) = '' THEN 0 ELSE CAST(trim(s.z) AS BIGINT) END AS domi_piso,
               s.d AS domi_depto, CAST(p AS VARCHAR) AS domi_codPostal, s.z AS z, p
        FROM merged
    )
    SELECT row_number() OVER (ORDER BY lower(rtrim(domi_calle)) NULLS LAST, domi_nro NULLS LAST, domi_piso NULLS LAST,
                                       lower(rtrim(domi_depto)) NULLS LAST, p NULLS LAST, lower(rtrim(z)) NULLS LAST,
                                       domi_calle NULLS LAST, domi_depto NULLS LAST, z NULLS LAST) AS domi_id,
           domi_calle, domi_nro, domi_piso, domi_depto, domi_codPostal
    FROM converted
)
SELECT CAST(domi_id AS INTEGER) AS domi_id, domi_calle, CAST(domi_nro AS INTEGER) AS domi_nro,
       CAST(domi_piso AS INTEGER) AS domi_piso, domi_depto, domi_codPostal,
       CAST(NULL AS VARCHAR) AS domi_ciudad, CAST(NULL AS VARCHAR) AS domi_localidad
FROM addresses
),
"Cliente" AS (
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
), addresses AS (
    WITH tuples AS (
        SELECT Cli_Dom_Calle AS c, Cli_Nro_Calle AS n, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto,
               Publ_Empresa_Cod_Postal
        FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
    ), merged AS (
        SELECT min({'c': c, 'd': d, 'z': z}) AS s, n, p
        FROM tuples GROUP BY lower(rtrim(c)), n, p, lower(rtrim(d)), lower(rtrim(z))
    ), converted AS (
        SELECT s.c AS domi_calle, n AS domi_nro,
               CASE WHEN s.z IS NULL THEN NULL WHEN trim(s.z) = '' THEN 0 ELSE CAST(trim(s.z) AS BIGINT) END AS domi_piso,
               s.d AS domi_depto, CAST(p AS VARCHAR) AS domi_codPostal, s.z AS z, p
        FROM merged
    )
    SELECT row_number() OVER (ORDER BY lower(rtrim(domi_calle)) NULLS LAST, domi_nro NULLS LAST, domi_piso NULLS LAST,
                                       lower(rtrim(domi_depto)) NULLS LAST, p NULLS LAST, lower(rtrim(z)) NULLS LAST,
                                       domi_calle NULLS LAST, domi_depto NULLS LAST, z NULLS LAST) AS domi_id,
           domi_calle, domi_nro, domi_piso, domi_depto, domi_codPostal
    FROM converted
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), address_keys AS (SELECT lower(rtrim(domi_calle)) AS k, domi_nro AS n, min(domi_id) AS id FROM addresses GROUP BY 1, 2),
people AS (
    SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail, Cli_Dom_Calle AS calle,
           Cli_Nro_Calle AS nro
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION
    SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
)
SELECT DISTINCT CAST(user_keys.id AS INTEGER) AS clie_idUsuario, 'DNI' AS clie_tipoDocumento,
       CAST(dni AS VARCHAR) AS clie_documento, nombre AS clie_nombre, apellido AS clie_apellido,
       TIMESTAMP '2017-01-01 00:00:00' AS clie_fechaNacimiento, mail AS clie_mail, CAST(NULL AS VARCHAR) AS clie_telefono,
       CAST(address_keys.id AS INTEGER) AS clie_idDomicilio
FROM people
LEFT JOIN user_keys
       ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
LEFT JOIN address_keys ON lower(rtrim(calle)) = address_keys.k AND nro = address_keys.n
),
"Empresa" AS (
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
), addresses AS (
    WITH tuples AS (
        SELECT Cli_Dom_Calle AS c, Cli_Nro_Calle AS n, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto,
               Publ_Empresa_Cod_Postal
        FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
    ), merged AS (
        SELECT min({'c': c, 'd': d, 'z': z}) AS s, n, p
        FROM tuples GROUP BY lower(rtrim(c)), n, p, lower(rtrim(d)), lower(rtrim(z))
    ), converted AS (
        SELECT s.c AS domi_calle, n AS domi_nro,
               CASE WHEN s.z IS NULL THEN NULL WHEN trim(s.z) = '' THEN 0 ELSE CAST(trim(s.z) AS BIGINT) END AS domi_piso,
               s.d AS domi_depto, CAST(p AS VARCHAR) AS domi_codPostal, s.z AS z, p
        FROM merged
    )
    SELECT row_number() OVER (ORDER BY lower(rtrim(domi_calle)) NULLS LAST, domi_nro NULLS LAST, domi_piso NULLS LAST,
                                       lower(rtrim(domi_depto)) NULLS LAST, p NULLS LAST, lower(rtrim(z)) NULLS LAST,
                                       domi_calle NULLS LAST, domi_depto NULLS LAST, z NULLS LAST) AS domi_id,
           domi_calle, domi_nro, domi_piso, domi_depto, domi_codPostal
    FROM converted
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), address_keys AS (SELECT lower(rtrim(domi_calle)) AS k, domi_nro AS n, min(domi_id) AS id FROM addresses GROUP BY 1, 2),
counts AS (
    SELECT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded, count(*) AS n,
           min(Publicacion_Rubro_Descripcion) AS spelling
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1, 2
), main AS (
    SELECT cuit, spelling FROM (
        SELECT *, row_number() OVER (PARTITION BY cuit ORDER BY n DESC, folded ASC NULLS LAST) AS rn FROM counts)
    WHERE rn = 1
), companies AS (
    SELECT DISTINCT Publ_Empresa_Cuit AS cuit, Publ_Empresa_Razon_Social AS razon, Publ_Empresa_Mail AS mail,
           Publ_Empresa_Dom_Calle AS calle, Publ_Empresa_Nro_Calle AS nro
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
)
SELECT DISTINCT CAST(user_keys.id AS INTEGER) AS empr_idUsuario, 'CUIT' AS empr_tipoDocumento, companies.cuit AS empr_documento,
       razon AS empr_razonSocial, CAST(NULL AS VARCHAR) AS empr_nombreContacto, main.spelling AS empr_rubroPrincipal,
       mail AS empr_mail, CAST(NULL AS VARCHAR) AS empr_telefono, CAST(address_keys.id AS INTEGER) AS empr_idDomicilio
FROM companies
LEFT JOIN user_keys ON lower(rtrim(replace(substring(razon, 1, 50), 'º:', ''))) = user_keys.k
LEFT JOIN address_keys ON lower(rtrim(calle)) = address_keys.k AND nro = address_keys.n
LEFT JOIN main ON companies.cuit = main.cuit
),
"Visibilidad" AS (
SELECT CAST(Publicacion_Visibilidad_Cod AS INTEGER) AS visi_id, min(Publicacion_Visibilidad_Desc) AS visi_descripcion,
       Publicacion_Visibilidad_Porcentaje AS visi_precioPublicar, Publicacion_Visibilidad_Precio AS visi_precioVenta,
       CAST(0 AS DECIMAL(18, 2)) AS visi_precioEnvio
FROM maestra
GROUP BY Publicacion_Visibilidad_Cod, lower(rtrim(Publicacion_Visibilidad_Desc)), Publicacion_Visibilidad_Porcentaje,
         Publicacion_Visibilidad_Precio
),
"Rubro" AS (
WITH categories AS (
    WITH names AS (
        SELECT min(Publicacion_Rubro_Descripcion) AS s, lower(rtrim(Publicacion_Rubro_Descripcion)) AS f
        FROM maestra GROUP BY 2
    )
    SELECT row_number() OVER (ORDER BY f ASC NULLS LAST) AS rubr_id, s AS rubr_descripcionCorta FROM names
)
SELECT CAST(rubr_id AS INTEGER) AS rubr_id, rubr_descripcionCorta, 'Sin Descripcion' AS rubr_descripcionLarga
FROM categories
),
"Publicacion" AS (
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
),
"Compra" AS (SELECT CAST(NULL AS BIGINT) AS comp_id, CAST(NULL AS TIMESTAMP) AS comp_fecha, CAST(NULL AS INT) AS comp_cantidad, CAST(NULL AS INT) AS comp_idPublicacion, CAST(NULL AS INT) AS comp_idUsuario WHERE false),
"Oferta" AS (SELECT CAST(NULL AS BIGINT) AS ofer_id, CAST(NULL AS TIMESTAMP) AS ofer_fecha, CAST(NULL AS DECIMAL(18,2)) AS ofer_monto, CAST(NULL AS INT) AS ofer_idPublicacion, CAST(NULL AS INT) AS ofer_idUsuario WHERE false),
"Calificacion" AS (SELECT CAST(NULL AS BIGINT) AS cali_id, CAST(NULL AS INT) AS cali_cantEstrellas, CAST(NULL AS VARCHAR) AS cali_descripcion, CAST(NULL AS BIGINT) AS cali_idCompra, CAST(NULL AS INT) AS cali_idUsuario WHERE false),
"MedioPago" AS (SELECT CAST(NULL AS INT) AS medi_id, CAST(NULL AS VARCHAR) AS medi_descripcion WHERE false),
"Factura" AS (SELECT CAST(NULL AS BIGINT) AS fact_id, CAST(NULL AS TIMESTAMP) AS fact_fecha, CAST(NULL AS DECIMAL(18,2)) AS fact_total, CAST(NULL AS INT) AS fact_idMedioPago, CAST(NULL AS INT) AS fact_idUsuario WHERE false),
"ItemFactura" AS (SELECT CAST(NULL AS BIGINT) AS item_id, CAST(NULL AS DECIMAL(18,2)) AS item_monto, CAST(NULL AS INT) AS item_cantidad, CAST(NULL AS VARCHAR) AS item_descripcion, CAST(NULL AS BIGINT) AS item_idFactura WHERE false),
report AS (
SELECT 0 AS pos, 'Funcionalidad' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(func_id IS NULL, false) OR coalesce(func_descripcion IS NULL, false) OR coalesce(coalesce(length(rtrim(func_descripcion)) > 50, false), false) OR coalesce(coalesce(func_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(func_id IN (SELECT func_id FROM "Funcionalidad" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "Funcionalidad"
UNION ALL
SELECT 1 AS pos, 'Rol' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(rol_id IS NULL, false) OR coalesce(rol_descripcion IS NULL, false) OR coalesce(rol_habilitado IS NULL, false) OR coalesce(coalesce(length(rtrim(rol_descripcion)) > 50, false), false) OR coalesce(coalesce(rol_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(rol_id IN (SELECT rol_id FROM "Rol" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "Rol"
UNION ALL
SELECT 2 AS pos, 'FuncionalidadRol' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(furo_idFuncionalidad IS NULL, false) OR coalesce(furo_idRol IS NULL, false) OR coalesce(coalesce(furo_idFuncionalidad NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(furo_idRol NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce((furo_idFuncionalidad, furo_idRol) IN (SELECT (furo_idFuncionalidad, furo_idRol) FROM "FuncionalidadRol" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((furo_idFuncionalidad IS NOT NULL AND furo_idFuncionalidad NOT IN (SELECT func_id FROM "Funcionalidad" WHERE func_id IS NOT NULL)), false) OR coalesce((furo_idRol IS NOT NULL AND furo_idRol NOT IN (SELECT rol_id FROM "Rol" WHERE rol_id IS NOT NULL)), false)) AS violations FROM "FuncionalidadRol"
UNION ALL
SELECT 3 AS pos, 'Usuario' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(usua_id IS NULL, false) OR coalesce(usua_username IS NULL, false) OR coalesce(usua_password IS NULL, false) OR coalesce(usua_fechaCreacion IS NULL, false) OR coalesce(usua_habilitado IS NULL, false) OR coalesce(usua_idRol IS NULL, false) OR coalesce(usua_intentosLogin IS NULL, false) OR coalesce(coalesce(length(rtrim(usua_username)) > 30, false), false) OR coalesce(coalesce(length(rtrim(usua_password)) > 64, false), false) OR coalesce(coalesce(usua_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(usua_idRol NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(usua_intentosLogin NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(usua_id IN (SELECT usua_id FROM "Usuario" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((usua_idRol IS NOT NULL AND usua_idRol NOT IN (SELECT rol_id FROM "Rol" WHERE rol_id IS NOT NULL)), false)) AS violations FROM "Usuario"
UNION ALL
SELECT 4 AS pos, 'Domicilio' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(domi_id IS NULL, false) OR coalesce(coalesce(length(rtrim(domi_calle)) > 100, false), false) OR coalesce(coalesce(length(rtrim(domi_depto)) > 5, false), false) OR coalesce(coalesce(length(rtrim(domi_codPostal)) > 20, false), false) OR coalesce(coalesce(length(rtrim(domi_ciudad)) > 50, false), false) OR coalesce(coalesce(length(rtrim(domi_localidad)) > 50, false), false) OR coalesce(coalesce(domi_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(domi_nro NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(domi_piso NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(domi_id IN (SELECT domi_id FROM "Domicilio" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "Domicilio"
UNION ALL
SELECT 5 AS pos, 'Cliente' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(clie_idUsuario IS NULL, false) OR coalesce(clie_tipoDocumento IS NULL, false) OR coalesce(clie_documento IS NULL, false) OR coalesce(coalesce(length(rtrim(clie_tipoDocumento)) > 30, false), false) OR coalesce(coalesce(length(rtrim(clie_documento)) > 50, false), false) OR coalesce(coalesce(length(rtrim(clie_nombre)) > 50, false), false) OR coalesce(coalesce(length(rtrim(clie_apellido)) > 50, false), false) OR coalesce(coalesce(length(rtrim(clie_mail)) > 100, false), false) OR coalesce(coalesce(length(rtrim(clie_telefono)) > 50, false), false) OR coalesce(coalesce(clie_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(clie_idDomicilio NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce((lower(rtrim(clie_tipoDocumento)), lower(rtrim(clie_documento))) IN (SELECT (lower(rtrim(clie_tipoDocumento)), lower(rtrim(clie_documento))) FROM "Cliente" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((clie_idUsuario IS NOT NULL AND clie_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false) OR coalesce((clie_idDomicilio IS NOT NULL AND clie_idDomicilio NOT IN (SELECT domi_id FROM "Domicilio" WHERE domi_id IS NOT NULL)), false)) AS violations FROM "Cliente"
UNION ALL
SELECT 6 AS pos, 'Empresa' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(empr_idUsuario IS NULL, false) OR coalesce(empr_tipoDocumento IS NULL, false) OR coalesce(empr_documento IS NULL, false) OR coalesce(coalesce(length(rtrim(empr_tipoDocumento)) > 30, false), false) OR coalesce(coalesce(length(rtrim(empr_documento)) > 50, false), false) OR coalesce(coalesce(length(rtrim(empr_razonSocial)) > 50, false), false) OR coalesce(coalesce(length(rtrim(empr_nombreContacto)) > 50, false), false) OR coalesce(coalesce(length(rtrim(empr_rubroPrincipal)) > 50, false), false) OR coalesce(coalesce(length(rtrim(empr_mail)) > 100, false), false) OR coalesce(coalesce(length(rtrim(empr_telefono)) > 50, false), false) OR coalesce(coalesce(empr_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(empr_idDomicilio NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce((lower(rtrim(empr_tipoDocumento)), lower(rtrim(empr_documento))) IN (SELECT (lower(rtrim(empr_tipoDocumento)), lower(rtrim(empr_documento))) FROM "Empresa" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((empr_idUsuario IS NOT NULL AND empr_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false) OR coalesce((empr_idDomicilio IS NOT NULL AND empr_idDomicilio NOT IN (SELECT domi_id FROM "Domicilio" WHERE domi_id IS NOT NULL)), false)) AS violations FROM "Empresa"
UNION ALL
SELECT 7 AS pos, 'Visibilidad' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(visi_id IS NULL, false) OR coalesce(visi_descripcion IS NULL, false) OR coalesce(coalesce(length(rtrim(visi_descripcion)) > 50, false), false) OR coalesce(coalesce(visi_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(visi_id IN (SELECT visi_id FROM "Visibilidad" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "Visibilidad"
UNION ALL
SELECT 8 AS pos, 'Rubro' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(rubr_id IS NULL, false) OR coalesce(rubr_descripcionCorta IS NULL, false) OR coalesce(rubr_descripcionLarga IS NULL, false) OR coalesce(coalesce(length(rtrim(rubr_descripcionCorta)) > 30, false), false) OR coalesce(coalesce(length(rtrim(rubr_descripcionLarga)) > 100, false), false) OR coalesce(coalesce(rubr_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(rubr_id IN (SELECT rubr_id FROM "Rubro" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "Rubro"
UNION ALL
SELECT 9 AS pos, 'Publicacion' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(publ_id IS NULL, false) OR coalesce(publ_descripcion IS NULL, false) OR coalesce(publ_stock IS NULL, false) OR coalesce(publ_fechaInicio IS NULL, false) OR coalesce(publ_fechaVencimiento IS NULL, false) OR coalesce(publ_precio IS NULL, false) OR coalesce(publ_tipo IS NULL, false) OR coalesce(publ_idVisibilidad IS NULL, false) OR coalesce(publ_idUsuario IS NULL, false) OR coalesce(publ_idRubro IS NULL, false) OR coalesce(coalesce(length(rtrim(publ_descripcion)) > 50, false), false) OR coalesce(coalesce(publ_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_stock NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_tipo NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_estado NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_idVisibilidad NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(publ_idRubro NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(publ_id IN (SELECT publ_id FROM "Publicacion" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((publ_idVisibilidad IS NOT NULL AND publ_idVisibilidad NOT IN (SELECT visi_id FROM "Visibilidad" WHERE visi_id IS NOT NULL)), false) OR coalesce((publ_idUsuario IS NOT NULL AND publ_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false) OR coalesce((publ_idRubro IS NOT NULL AND publ_idRubro NOT IN (SELECT rubr_id FROM "Rubro" WHERE rubr_id IS NOT NULL)), false)) AS violations FROM "Publicacion"
UNION ALL
SELECT 10 AS pos, 'Compra' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(comp_id IS NULL, false) OR coalesce(comp_fecha IS NULL, false) OR coalesce(comp_cantidad IS NULL, false) OR coalesce(comp_idPublicacion IS NULL, false) OR coalesce(comp_idUsuario IS NULL, false) OR coalesce(coalesce(comp_cantidad NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(comp_idPublicacion NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(comp_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(comp_id IN (SELECT comp_id FROM "Compra" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((comp_idPublicacion IS NOT NULL AND comp_idPublicacion NOT IN (SELECT publ_id FROM "Publicacion" WHERE publ_id IS NOT NULL)), false) OR coalesce((comp_idUsuario IS NOT NULL AND comp_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false)) AS violations FROM "Compra"
UNION ALL
SELECT 11 AS pos, 'Oferta' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(ofer_id IS NULL, false) OR coalesce(ofer_fecha IS NULL, false) OR coalesce(ofer_monto IS NULL, false) OR coalesce(ofer_idPublicacion IS NULL, false) OR coalesce(ofer_idUsuario IS NULL, false) OR coalesce(coalesce(ofer_idPublicacion NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(ofer_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(ofer_id IN (SELECT ofer_id FROM "Oferta" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((ofer_idPublicacion IS NOT NULL AND ofer_idPublicacion NOT IN (SELECT publ_id FROM "Publicacion" WHERE publ_id IS NOT NULL)), false) OR coalesce((ofer_idUsuario IS NOT NULL AND ofer_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false)) AS violations FROM "Oferta"
UNION ALL
SELECT 12 AS pos, 'Calificacion' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(cali_id IS NULL, false) OR coalesce(cali_cantEstrellas IS NULL, false) OR coalesce(cali_idCompra IS NULL, false) OR coalesce(cali_idUsuario IS NULL, false) OR coalesce(coalesce(length(rtrim(cali_descripcion)) > 250, false), false) OR coalesce(coalesce(cali_cantEstrellas NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(cali_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(cali_id IN (SELECT cali_id FROM "Calificacion" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((cali_idCompra IS NOT NULL AND cali_idCompra NOT IN (SELECT comp_id FROM "Compra" WHERE comp_id IS NOT NULL)), false) OR coalesce((cali_idUsuario IS NOT NULL AND cali_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false)) AS violations FROM "Calificacion"
UNION ALL
SELECT 13 AS pos, 'MedioPago' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(medi_id IS NULL, false) OR coalesce(medi_descripcion IS NULL, false) OR coalesce(coalesce(length(rtrim(medi_descripcion)) > 50, false), false) OR coalesce(coalesce(medi_id NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(medi_id IN (SELECT medi_id FROM "MedioPago" GROUP BY ALL HAVING count(*) > 1), false)) AS violations FROM "MedioPago"
UNION ALL
SELECT 14 AS pos, 'Factura' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(fact_id IS NULL, false) OR coalesce(fact_fecha IS NULL, false) OR coalesce(fact_total IS NULL, false) OR coalesce(fact_idMedioPago IS NULL, false) OR coalesce(fact_idUsuario IS NULL, false) OR coalesce(coalesce(fact_idMedioPago NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(coalesce(fact_idUsuario NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(fact_id IN (SELECT fact_id FROM "Factura" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((fact_idMedioPago IS NOT NULL AND fact_idMedioPago NOT IN (SELECT medi_id FROM "MedioPago" WHERE medi_id IS NOT NULL)), false) OR coalesce((fact_idUsuario IS NOT NULL AND fact_idUsuario NOT IN (SELECT usua_id FROM "Usuario" WHERE usua_id IS NOT NULL)), false)) AS violations FROM "Factura"
UNION ALL
SELECT 15 AS pos, 'ItemFactura' AS "table", count(*) AS rows, count(*) FILTER (WHERE coalesce(item_id IS NULL, false) OR coalesce(item_monto IS NULL, false) OR coalesce(item_cantidad IS NULL, false) OR coalesce(item_descripcion IS NULL, false) OR coalesce(item_idFactura IS NULL, false) OR coalesce(coalesce(length(rtrim(item_descripcion)) > 50, false), false) OR coalesce(coalesce(item_cantidad NOT BETWEEN -2147483648 AND 2147483647, false), false) OR coalesce(item_id IN (SELECT item_id FROM "ItemFactura" GROUP BY ALL HAVING count(*) > 1), false) OR coalesce((item_idFactura IS NOT NULL AND item_idFactura NOT IN (SELECT fact_id FROM "Factura" WHERE fact_id IS NOT NULL)), false)) AS violations FROM "ItemFactura"
)
SELECT "table", rows, violations, (SELECT max(violations) FROM report) = 0 AS written FROM report
