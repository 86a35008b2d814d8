-- Distinct addresses of all present parties, floor and postal code swapped, numbered in address order.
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
)
SELECT CAST(domi_id AS INTEGER) AS domi_id, domi_calle, CAST(domi_nro AS INTEGER) AS domi_nro,
       CAST(domi_piso AS INTEGER) AS domi_piso, domi_depto, domi_codPostal,
       CAST(NULL AS VARCHAR) AS domi_ciudad, CAST(NULL AS VARCHAR) AS domi_localidad
FROM addresses
