-- Rows of the later extract per reason they cannot be loaded, plus 'none' for loadable rows.
WITH flags AS (
    SELECT *,
        coalesce((Cli_Dni IS NOT NULL AND (Cli_Nombre IS NULL OR Cli_Apeliido IS NULL)), false)
            OR coalesce((Publ_Cli_Dni IS NOT NULL AND (Publ_Cli_Nombre IS NULL OR Publ_Cli_Apeliido IS NULL)), false)
            AS person_name_missing,
        coalesce(Cli_Dni IS NOT NULL AND length(rtrim(replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', ''))) > 30, false)
            OR coalesce(Publ_Cli_Dni IS NOT NULL AND length(rtrim(replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', ''))) > 30, false)
            OR coalesce(Publ_Empresa_Razon_Social IS NOT NULL AND length(rtrim(replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', ''))) > 30, false)
            AS username_too_long,
        (Cli_Dni IS NOT NULL AND coalesce(Cli_Cod_Postal IS NOT NULL AND trim(Cli_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Cli_Cod_Postal), '[+-]?[0-9]+'), false), false))
            OR (Publ_Cli_Dni IS NOT NULL AND coalesce(Publ_Cli_Cod_Postal IS NOT NULL AND trim(Publ_Cli_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Publ_Cli_Cod_Postal), '[+-]?[0-9]+'), false), false))
            OR (Publ_Empresa_Cuit IS NOT NULL AND coalesce(Publ_Empresa_Cod_Postal IS NOT NULL AND trim(Publ_Empresa_Cod_Postal) <> '' AND NOT coalesce(regexp_full_match(trim(Publ_Empresa_Cod_Postal), '[+-]?[0-9]+'), false), false))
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
)
SELECT 'person_name_missing' AS reason, count(*) FILTER (WHERE person_name_missing) AS rows FROM flags
UNION ALL
SELECT 'username_too_long' AS reason, count(*) FILTER (WHERE username_too_long) AS rows FROM flags
UNION ALL
SELECT 'postal_code_not_integer' AS reason, count(*) FILTER (WHERE postal_code_not_integer) AS rows FROM flags
UNION ALL
SELECT 'company_name_missing' AS reason, count(*) FILTER (WHERE company_name_missing) AS rows FROM flags
UNION ALL
SELECT 'category_invalid' AS reason, count(*) FILTER (WHERE category_invalid) AS rows FROM flags
UNION ALL
SELECT 'tier_missing' AS reason, count(*) FILTER (WHERE tier_missing) AS rows FROM flags
UNION ALL
SELECT 'title_invalid' AS reason, count(*) FILTER (WHERE title_invalid) AS rows FROM flags
UNION ALL
SELECT 'none', count(*) FROM loadable
