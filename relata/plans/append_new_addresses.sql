-- Addresses first seen in the loadable rows of the later extract, ids continuing in address order.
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
), delta_addresses AS (
    WITH tuples AS (
        SELECT Cli_Dom_Calle AS c, Cli_Nro_Calle AS n, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z
        FROM loadable WHERE Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal
        FROM loadable WHERE Publ_Cli_Dni IS NOT NULL
        UNION ALL
        SELECT Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto,
               Publ_Empresa_Cod_Postal
        FROM loadable WHERE Publ_Empresa_Cuit IS NOT NULL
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
SELECT CAST((SELECT max(domi_id) FROM addresses)
            + row_number() OVER (ORDER BY d.domi_id) AS INTEGER) AS domi_id,
       d.domi_calle, CAST(d.domi_nro AS INTEGER) AS domi_nro, CAST(d.domi_piso AS INTEGER) AS domi_piso, d.domi_depto,
       d.domi_codPostal, CAST(NULL AS VARCHAR) AS domi_ciudad, CAST(NULL AS VARCHAR) AS domi_localidad
FROM delta_addresses d
WHERE NOT EXISTS (
    SELECT 1 FROM addresses e
    WHERE lower(rtrim(e.domi_calle)) IS NOT DISTINCT FROM lower(rtrim(d.domi_calle))
      AND e.domi_nro IS NOT DISTINCT FROM d.domi_nro
      AND e.domi_piso IS NOT DISTINCT FROM d.domi_piso
      AND lower(rtrim(e.domi_depto)) IS NOT DISTINCT FROM lower(rtrim(d.domi_depto))
      AND lower(rtrim(e.domi_codPostal)) IS NOT DISTINCT FROM lower(rtrim(d.domi_codPostal)))
