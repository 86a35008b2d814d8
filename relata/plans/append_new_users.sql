-- Users for company and person names first seen in the loadable rows of the later extract, ids continuing.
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
), flags AS (
    SELECT *,
        coalesce((Cli_Dni IS NOT NULL AND (Cli_Nombre IS NULL OR Cli_Apeliido IS NULL)), false)
            OR coalesce((Publ_Cli_Dni IS NOT NULL AND (Publ_Cli_Nombre IS NULL OR Publ_Cli_Apeliido IS NULL)), false)
            AS person_name_missing,
        coalesce(Cli_Dni IS NOT NULL AND length(rtrim(replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', ''))) > 30, false)
            OR coalesce(Publ_Cli_Dni IS NOT NULL AND length(rtrim(replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', ''))) > 30, false)
            OR coalesce(Publ_Empresa_Razon_Social IS NOT NULL AND length(rtrim(replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', ''))) > 30, false)
            AS username_too_long,
        (Cli_Dni IS NOT NULL AND coalesce(Cli_Cod_Postal IS NOT NULL AND trim(Cli_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Cli_Cod_Postal), '[+-]?[0-9]+') AND TRY_CAST(trim(Cli_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647, false), false))
            OR (Publ_Cli_Dni IS NOT NULL AND coalesce(Publ_Cli_Cod_Postal IS NOT NULL AND trim(Publ_Cli_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Publ_Cli_Cod_Postal), '[+-]?[0-9]+') AND TRY_CAST(trim(Publ_Cli_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647, false), false))
            OR (Publ_Empresa_Cuit IS NOT NULL AND coalesce(Publ_Empresa_Cod_Postal IS NOT NULL AND trim(Publ_Empresa_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Publ_Empresa_Cod_Postal), '[+-]?[0-9]+') AND TRY_CAST(trim(Publ_Empresa_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647, false), false))
            AS postal_code_not_integer,
        coalesce(Publ_Empresa_Cuit IS NOT NULL AND Publ_Empresa_Razon_Social IS NULL, false) AS company_name_missing,
        coalesce(Publicacion_Rubro_Descripcion IS NULL OR length(rtrim(Publicacion_Rubro_Descripcion)) > 30, false)
            AS category_invalid,
        coalesce(Publicacion_Visibilidad_Cod IS NULL OR Publicacion_Visibilidad_Desc IS NULL, false) AS tier_missing,
        coalesce(Publ_Empresa_Cuit IS NOT NULL
                 AND (Publicacion_Descripcion IS NULL OR length(rtrim(Publicacion_Descripcion)) > 50), false)
            AS title_invalid
    FROM maestra_delta
), loadable AS (
    SELECT * EXCLUDE (person_name_missing, username_too_long, postal_code_not_integer, company_name_missing,
                      category_invalid, tier_missing, title_invalid)
    FROM flags
    WHERE NOT (person_name_missing OR username_too_long OR postal_code_not_integer OR company_name_missing
               OR category_invalid OR tier_missing OR title_invalid)
),
companies AS (
    SELECT replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', '') AS u FROM loadable WHERE Publ_Empresa_Razon_Social IS NOT NULL
), persons AS (
    SELECT replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', '') AS u FROM loadable WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', '') FROM loadable WHERE Publ_Cli_Dni IS NOT NULL
), candidates AS (
    SELECT 2 AS batch, 3 AS rol, min(u) AS u FROM companies GROUP BY lower(rtrim(u))
    UNION ALL SELECT 3, 2, min(u) FROM persons GROUP BY lower(rtrim(u))
), fresh AS (
    SELECT * FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM users e
                      WHERE e.rol = c.rol AND lower(rtrim(e.usua_username)) IS NOT DISTINCT FROM lower(rtrim(c.u)))
)
SELECT CAST((SELECT max(usua_id) FROM users)
            + row_number() OVER (ORDER BY batch, lower(rtrim(u)) NULLS LAST, u NULLS LAST) AS INTEGER) AS usua_id,
       u AS usua_username, '0x' || upper(substring(sha256('password'), 1, 32)) AS usua_password,
       TIMESTAMP '2017-01-01 00:00:00' AS usua_fechaCreacion, true AS usua_habilitado, CAST(rol AS INTEGER) AS usua_idRol,
       0 AS usua_intentosLogin
FROM fresh
