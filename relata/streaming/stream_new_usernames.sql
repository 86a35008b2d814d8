-- Company (role 3) and person (role 2) usernames of all rows, one per role and folded name, smallest spelling.
WITH names AS (
    SELECT 3 AS role, replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', '') AS u
    FROM maestra WHERE Publ_Empresa_Razon_Social IS NOT NULL
    UNION ALL
    SELECT 2, replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', '')
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT 2, replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', '')
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
)
SELECT CAST(role AS INTEGER) AS usua_idRol, min(u) AS usua_username
FROM names WHERE u IS NOT NULL GROUP BY role, lower(rtrim(u))
