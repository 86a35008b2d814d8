-- Clients from buyers and person sellers, with user and address resolved through folded keys.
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
