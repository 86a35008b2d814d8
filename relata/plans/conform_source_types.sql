-- Source values that cannot take their target column's 32-bit integer type, with their rows.
WITH checks AS (
    SELECT 'Cli_Cod_Postal' AS "column", Cli_Cod_Postal AS value,
           Cli_Cod_Postal IS NOT NULL AND trim(Cli_Cod_Postal) <> ''
           AND NOT coalesce(regexp_full_match(trim(Cli_Cod_Postal), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(Cli_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647,
                            false) AS bad
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT 'Publ_Cli_Cod_Postal', Publ_Cli_Cod_Postal,
           Publ_Cli_Cod_Postal IS NOT NULL AND trim(Publ_Cli_Cod_Postal) <> ''
           AND NOT coalesce(regexp_full_match(trim(Publ_Cli_Cod_Postal), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(Publ_Cli_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647,
                            false)
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    UNION ALL
    SELECT 'Publ_Empresa_Cod_Postal', Publ_Empresa_Cod_Postal,
           Publ_Empresa_Cod_Postal IS NOT NULL AND trim(Publ_Empresa_Cod_Postal) <> ''
           AND NOT coalesce(regexp_full_match(trim(Publ_Empresa_Cod_Postal), '[+-]?[0-9]+')
                            AND TRY_CAST(trim(Publ_Empresa_Cod_Postal) AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647,
                            false)
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
    UNION ALL
    SELECT 'Cli_Nro_Calle', CAST(Cli_Nro_Calle AS VARCHAR), NOT coalesce(Cli_Nro_Calle BETWEEN -2147483648 AND 2147483647, true)
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT 'Publ_Cli_Nro_Calle', CAST(Publ_Cli_Nro_Calle AS VARCHAR),
           NOT coalesce(Publ_Cli_Nro_Calle BETWEEN -2147483648 AND 2147483647, true)
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    UNION ALL
    SELECT 'Publ_Empresa_Nro_Calle', CAST(Publ_Empresa_Nro_Calle AS VARCHAR),
           NOT coalesce(Publ_Empresa_Nro_Calle BETWEEN -2147483648 AND 2147483647, true)
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
    UNION ALL
    SELECT 'Publicacion_Stock', CAST(Publicacion_Stock AS VARCHAR),
           NOT coalesce(Publicacion_Stock BETWEEN -2147483648 AND 2147483647, true) FROM maestra
    UNION ALL
    SELECT 'Publicacion_Cod', CAST(Publicacion_Cod AS VARCHAR),
           NOT coalesce(Publicacion_Cod BETWEEN -2147483648 AND 2147483647, true) FROM maestra
    UNION ALL
    SELECT 'Publicacion_Visibilidad_Cod', CAST(Publicacion_Visibilidad_Cod AS VARCHAR),
           NOT coalesce(Publicacion_Visibilidad_Cod BETWEEN -2147483648 AND 2147483647, true) FROM maestra
)
SELECT "column", value, count(*) AS rows FROM checks WHERE bad GROUP BY 1, 2
