-- Bids that load: positive amount, a migrated listing, and a bidder resolving to one user.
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
WHERE o.ofer_monto > 0 AND o.ofer_idPublicacion IN (SELECT publ_id FROM listings) AND pu.uid IS NOT NULL
