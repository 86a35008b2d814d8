-- Folded categories first seen in the loadable rows of the later extract, ids continuing in folded order.
WITH categories AS (
    WITH names AS (
        SELECT min(Publicacion_Rubro_Descripcion) AS s, lower(rtrim(Publicacion_Rubro_Descripcion)) AS f
        FROM maestra GROUP BY 2
    )
    SELECT row_number() OVER (ORDER BY f ASC NULLS LAST) AS rubr_id, s AS rubr_descripcionCorta FROM names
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
candidates AS (
    SELECT lower(rtrim(Publicacion_Rubro_Descripcion)) AS f, min(Publicacion_Rubro_Descripcion) AS s
    FROM loadable GROUP BY 1
), fresh AS (
    SELECT * FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM categories e WHERE lower(rtrim(e.rubr_descripcionCorta)) IS NOT DISTINCT FROM c.f)
)
SELECT CAST((SELECT max(rubr_id) FROM categories) + row_number() OVER (ORDER BY f ASC NULLS LAST) AS INTEGER) AS rubr_id,
       s AS rubr_descripcionCorta, 'Sin Descripcion' AS rubr_descripcionLarga
FROM fresh
