-- Users: the administrator, then companies, then persons, each batch folded and numbered in order.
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
