-- Loaded and quarantined records per operational table (records merged by id; every other record is set aside).
SELECT 'MedioPago' AS "table", (SELECT count(*) FROM (WITH methods AS (
    SELECT lower(trim(fact_medioPago)) AS k, min(trim(fact_medioPago)) AS spelling
    FROM facturas WHERE fact_medioPago IS NOT NULL AND trim(fact_medioPago) <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS medi_id, spelling AS medi_descripcion FROM methods)) AS loaded, CAST(0 AS BIGINT) AS quarantined
UNION ALL SELECT 'Compra', l, (SELECT count(*) FROM (SELECT DISTINCT * FROM compras)) - l
    FROM (SELECT count(*) AS l FROM (WITH users AS (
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
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), clients AS (
    WITH people AS (
        SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail,
               Cli_Dom_Calle AS calle, Cli_Nro_Calle AS nro
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION
        SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    )
    SELECT DISTINCT user_keys.id AS clie_idUsuario, CAST(dni AS VARCHAR) AS clie_documento
    FROM people
    LEFT JOIN user_keys
           ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
), listings AS (
    SELECT DISTINCT Publicacion_Cod AS publ_id FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), person_users AS (
    SELECT clie_documento AS doc, min(clie_idUsuario) AS uid FROM clients
    GROUP BY 1 HAVING count(DISTINCT clie_idUsuario) = 1 AND count(*) = count(clie_idUsuario)
), loaded_purchases AS (
    SELECT p.comp_id, p.comp_fecha, p.comp_cantidad, p.comp_idPublicacion, pu.uid AS comp_idUsuario
    FROM (SELECT DISTINCT * FROM compras) p
    LEFT JOIN person_users pu ON CAST(p.comp_dniComprador AS VARCHAR) = pu.doc
    WHERE p.comp_cantidad > 0 AND p.comp_idPublicacion IN (SELECT publ_id FROM listings) AND pu.uid IS NOT NULL
)
SELECT comp_id, comp_fecha, comp_cantidad, CAST(comp_idPublicacion AS INTEGER) AS comp_idPublicacion,
       CAST(comp_idUsuario AS INTEGER) AS comp_idUsuario
FROM loaded_purchases))
UNION ALL SELECT 'Oferta', l, (SELECT count(*) FROM (SELECT DISTINCT * FROM ofertas)) - l
    FROM (SELECT count(*) AS l FROM (WITH users AS (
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
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), clients AS (
    WITH people AS (
        SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail,
               Cli_Dom_Calle AS calle, Cli_Nro_Calle AS nro
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION
        SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    )
    SELECT DISTINCT user_keys.id AS clie_idUsuario, CAST(dni AS VARCHAR) AS clie_documento
    FROM people
    LEFT JOIN user_keys
           ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
), listings AS (
    SELECT DISTINCT Publicacion_Cod AS publ_id FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), person_users AS (
    SELECT clie_documento AS doc, min(clie_idUsuario) AS uid FROM clients
    GROUP BY 1 HAVING count(DISTINCT clie_idUsuario) = 1 AND count(*) = count(clie_idUsuario)
)
SELECT o.ofer_id, o.ofer_fecha, o.ofer_monto, CAST(o.ofer_idPublicacion AS INTEGER) AS ofer_idPublicacion,
       CAST(pu.uid AS INTEGER) AS ofer_idUsuario
FROM (SELECT DISTINCT * FROM ofertas) o
LEFT JOIN person_users pu ON CAST(o.ofer_dniOferente AS VARCHAR) = pu.doc
WHERE o.ofer_monto > 0 AND o.ofer_idPublicacion IN (SELECT publ_id FROM listings) AND pu.uid IS NOT NULL))
UNION ALL SELECT 'Calificacion', l, (SELECT count(*) FROM (SELECT DISTINCT * FROM calificaciones)) - l
    FROM (SELECT count(*) AS l FROM (WITH users AS (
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
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), clients AS (
    WITH people AS (
        SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail,
               Cli_Dom_Calle AS calle, Cli_Nro_Calle AS nro
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION
        SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    )
    SELECT DISTINCT user_keys.id AS clie_idUsuario, CAST(dni AS VARCHAR) AS clie_documento
    FROM people
    LEFT JOIN user_keys
           ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
), listings AS (
    SELECT DISTINCT Publicacion_Cod AS publ_id FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), person_users AS (
    SELECT clie_documento AS doc, min(clie_idUsuario) AS uid FROM clients
    GROUP BY 1 HAVING count(DISTINCT clie_idUsuario) = 1 AND count(*) = count(clie_idUsuario)
), loaded_purchases AS (
    SELECT p.comp_id, p.comp_fecha, p.comp_cantidad, p.comp_idPublicacion, pu.uid AS comp_idUsuario
    FROM (SELECT DISTINCT * FROM compras) p
    LEFT JOIN person_users pu ON CAST(p.comp_dniComprador AS VARCHAR) = pu.doc
    WHERE p.comp_cantidad > 0 AND p.comp_idPublicacion IN (SELECT publ_id FROM listings) AND pu.uid IS NOT NULL
)
SELECT c.cali_id, c.cali_cantEstrellas, c.cali_descripcion, c.cali_idCompra, CAST(pu.uid AS INTEGER) AS cali_idUsuario
FROM (SELECT DISTINCT * FROM calificaciones) c
LEFT JOIN person_users pu ON CAST(c.cali_dniCalificador AS VARCHAR) = pu.doc
WHERE c.cali_cantEstrellas BETWEEN 1 AND 5
  AND c.cali_idCompra IN (SELECT comp_id FROM loaded_purchases)
  AND (c.cali_descripcion IS NULL OR length(rtrim(c.cali_descripcion)) <= 250)
  AND pu.uid IS NOT NULL))
UNION ALL SELECT 'Factura', l, (SELECT count(*) FROM (SELECT DISTINCT * FROM facturas)) - l
    FROM (SELECT count(*) AS l FROM (WITH users AS (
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
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), clients AS (
    WITH people AS (
        SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail,
               Cli_Dom_Calle AS calle, Cli_Nro_Calle AS nro
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION
        SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    )
    SELECT DISTINCT user_keys.id AS clie_idUsuario, CAST(dni AS VARCHAR) AS clie_documento
    FROM people
    LEFT JOIN user_keys
           ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
), listings AS (
    SELECT DISTINCT Publicacion_Cod AS publ_id FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), person_users AS (
    SELECT clie_documento AS doc, min(clie_idUsuario) AS uid FROM clients
    GROUP BY 1 HAVING count(DISTINCT clie_idUsuario) = 1 AND count(*) = count(clie_idUsuario)
), methods AS (
    WITH names AS (
        SELECT lower(trim(fact_medioPago)) AS k FROM facturas
        WHERE fact_medioPago IS NOT NULL AND trim(fact_medioPago) <> '' GROUP BY 1
    )
    SELECT k, row_number() OVER (ORDER BY k) AS medi_id FROM names
), companies AS (
    SELECT DISTINCT user_keys.id AS empr_idUsuario, Publ_Empresa_Cuit AS empr_documento
    FROM maestra
    LEFT JOIN user_keys ON lower(rtrim(replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', ''))) = user_keys.k
    WHERE Publ_Empresa_Cuit IS NOT NULL
), company_users AS (
    SELECT lower(rtrim(empr_documento)) AS k, min(empr_idUsuario) AS uid FROM companies
    GROUP BY 1 HAVING count(DISTINCT empr_idUsuario) = 1 AND count(*) = count(empr_idUsuario)
), loaded_invoices AS (
    SELECT f.fact_id, f.fact_fecha, f.fact_total, m.medi_id AS fact_idMedioPago,
           CASE WHEN f.fact_cuitVendedor IS NOT NULL THEN cu.uid ELSE pu.uid END AS fact_idUsuario
    FROM (SELECT DISTINCT * FROM facturas) f
    LEFT JOIN methods m ON lower(trim(f.fact_medioPago)) = m.k
    LEFT JOIN company_users cu ON lower(rtrim(f.fact_cuitVendedor)) = cu.k
    LEFT JOIN person_users pu ON CAST(f.fact_dniVendedor AS VARCHAR) = pu.doc
    WHERE m.medi_id IS NOT NULL
      AND (CASE WHEN f.fact_cuitVendedor IS NOT NULL THEN cu.uid ELSE pu.uid END) IS NOT NULL
)
SELECT fact_id, fact_fecha, fact_total, CAST(fact_idMedioPago AS INTEGER) AS fact_idMedioPago,
       CAST(fact_idUsuario AS INTEGER) AS fact_idUsuario
FROM loaded_invoices))
UNION ALL SELECT 'ItemFactura', l, (SELECT count(*) FROM (SELECT DISTINCT * FROM factura_items)) - l
    FROM (SELECT count(*) AS l FROM (WITH users AS (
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
), user_keys AS (SELECT lower(rtrim(usua_username)) AS k, min(usua_id) AS id FROM users GROUP BY 1), clients AS (
    WITH people AS (
        SELECT Cli_Dni AS dni, Cli_Nombre AS nombre, Cli_Apeliido AS apellido, Cli_Mail AS mail,
               Cli_Dom_Calle AS calle, Cli_Nro_Calle AS nro
        FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION
        SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle
        FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    )
    SELECT DISTINCT user_keys.id AS clie_idUsuario, CAST(dni AS VARCHAR) AS clie_documento
    FROM people
    LEFT JOIN user_keys
           ON lower(rtrim(replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', ''))) = user_keys.k
), listings AS (
    SELECT DISTINCT Publicacion_Cod AS publ_id FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), person_users AS (
    SELECT clie_documento AS doc, min(clie_idUsuario) AS uid FROM clients
    GROUP BY 1 HAVING count(DISTINCT clie_idUsuario) = 1 AND count(*) = count(clie_idUsuario)
), methods AS (
    WITH names AS (
        SELECT lower(trim(fact_medioPago)) AS k FROM facturas
        WHERE fact_medioPago IS NOT NULL AND trim(fact_medioPago) <> '' GROUP BY 1
    )
    SELECT k, row_number() OVER (ORDER BY k) AS medi_id FROM names
), companies AS (
    SELECT DISTINCT user_keys.id AS empr_idUsuario, Publ_Empresa_Cuit AS empr_documento
    FROM maestra
    LEFT JOIN user_keys ON lower(rtrim(replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', ''))) = user_keys.k
    WHERE Publ_Empresa_Cuit IS NOT NULL
), company_users AS (
    SELECT lower(rtrim(empr_documento)) AS k, min(empr_idUsuario) AS uid FROM companies
    GROUP BY 1 HAVING count(DISTINCT empr_idUsuario) = 1 AND count(*) = count(empr_idUsuario)
), loaded_invoices AS (
    SELECT f.fact_id, f.fact_fecha, f.fact_total, m.medi_id AS fact_idMedioPago,
           CASE WHEN f.fact_cuitVendedor IS NOT NULL THEN cu.uid ELSE pu.uid END AS fact_idUsuario
    FROM (SELECT DISTINCT * FROM facturas) f
    LEFT JOIN methods m ON lower(trim(f.fact_medioPago)) = m.k
    LEFT JOIN company_users cu ON lower(rtrim(f.fact_cuitVendedor)) = cu.k
    LEFT JOIN person_users pu ON CAST(f.fact_dniVendedor AS VARCHAR) = pu.doc
    WHERE m.medi_id IS NOT NULL
      AND (CASE WHEN f.fact_cuitVendedor IS NOT NULL THEN cu.uid ELSE pu.uid END) IS NOT NULL
)
SELECT i.item_id, i.item_monto, i.item_cantidad, i.item_descripcion, i.item_idFactura
FROM (SELECT DISTINCT * FROM factura_items) i
WHERE i.item_idFactura IN (SELECT fact_id FROM loaded_invoices) AND length(rtrim(i.item_descripcion)) <= 50))
