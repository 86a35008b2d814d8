-- Companies whose category with most rows over both extracts differs from that of the first one.
WITH flags AS (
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
), counts AS (
    SELECT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded,
           count(*) FILTER (WHERE first) AS old_rows, count(*) AS new_rows,
           min(Publicacion_Rubro_Descripcion) FILTER (WHERE first) AS old_spelling, min(Publicacion_Rubro_Descripcion) AS spelling
    FROM (SELECT true AS first, * FROM maestra UNION ALL BY NAME SELECT false AS first, * FROM loadable)
    WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1, 2
), old AS (
    SELECT * FROM counts WHERE old_rows > 0
    QUALIFY row_number() OVER (PARTITION BY cuit ORDER BY old_rows DESC, folded ASC NULLS LAST) = 1
), new AS (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY cuit ORDER BY new_rows DESC, folded ASC NULLS LAST) = 1
)
SELECT cuit, old.old_spelling AS old_category, new.spelling AS new_category, new.new_rows
FROM old JOIN new USING (cuit) WHERE old.folded IS DISTINCT FROM new.folded
