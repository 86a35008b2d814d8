-- Rows, NULLs and blank strings of each of the 39 source columns.
SELECT 'Cli_Dni' AS "column", count(*) AS rows, count(*) - count(Cli_Dni) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Nombre' AS "column", count(*) AS rows, count(*) - count(Cli_Nombre) AS nulls, count(*) FILTER (WHERE trim(Cli_Nombre) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Apeliido' AS "column", count(*) AS rows, count(*) - count(Cli_Apeliido) AS nulls, count(*) FILTER (WHERE trim(Cli_Apeliido) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Mail' AS "column", count(*) AS rows, count(*) - count(Cli_Mail) AS nulls, count(*) FILTER (WHERE trim(Cli_Mail) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Dom_Calle' AS "column", count(*) AS rows, count(*) - count(Cli_Dom_Calle) AS nulls, count(*) FILTER (WHERE trim(Cli_Dom_Calle) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Nro_Calle' AS "column", count(*) AS rows, count(*) - count(Cli_Nro_Calle) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Piso' AS "column", count(*) AS rows, count(*) - count(Cli_Piso) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Depto' AS "column", count(*) AS rows, count(*) - count(Cli_Depto) AS nulls, count(*) FILTER (WHERE trim(Cli_Depto) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Cli_Cod_Postal' AS "column", count(*) AS rows, count(*) - count(Cli_Cod_Postal) AS nulls, count(*) FILTER (WHERE trim(Cli_Cod_Postal) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Dni' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Dni) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Nombre' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Nombre) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Nombre) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Apeliido' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Apeliido) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Apeliido) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Mail' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Mail) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Mail) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Dom_Calle' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Dom_Calle) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Dom_Calle) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Nro_Calle' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Nro_Calle) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Piso' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Piso) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Depto' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Depto) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Depto) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Cli_Cod_Postal' AS "column", count(*) AS rows, count(*) - count(Publ_Cli_Cod_Postal) AS nulls, count(*) FILTER (WHERE trim(Publ_Cli_Cod_Postal) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Cuit' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Cuit) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Cuit) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Razon_Social' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Razon_Social) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Razon_Social) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Mail' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Mail) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Mail) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Dom_Calle' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Dom_Calle) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Dom_Calle) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Nro_Calle' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Nro_Calle) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Piso' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Piso) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Depto' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Depto) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Depto) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publ_Empresa_Cod_Postal' AS "column", count(*) AS rows, count(*) - count(Publ_Empresa_Cod_Postal) AS nulls, count(*) FILTER (WHERE trim(Publ_Empresa_Cod_Postal) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Cod' AS "column", count(*) AS rows, count(*) - count(Publicacion_Cod) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Descripcion' AS "column", count(*) AS rows, count(*) - count(Publicacion_Descripcion) AS nulls, count(*) FILTER (WHERE trim(Publicacion_Descripcion) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Stock' AS "column", count(*) AS rows, count(*) - count(Publicacion_Stock) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Fecha' AS "column", count(*) AS rows, count(*) - count(Publicacion_Fecha) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Fecha_Venc' AS "column", count(*) AS rows, count(*) - count(Publicacion_Fecha_Venc) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Precio' AS "column", count(*) AS rows, count(*) - count(Publicacion_Precio) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Tipo' AS "column", count(*) AS rows, count(*) - count(Publicacion_Tipo) AS nulls, count(*) FILTER (WHERE trim(Publicacion_Tipo) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Estado' AS "column", count(*) AS rows, count(*) - count(Publicacion_Estado) AS nulls, count(*) FILTER (WHERE trim(Publicacion_Estado) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Rubro_Descripcion' AS "column", count(*) AS rows, count(*) - count(Publicacion_Rubro_Descripcion) AS nulls, count(*) FILTER (WHERE trim(Publicacion_Rubro_Descripcion) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Visibilidad_Cod' AS "column", count(*) AS rows, count(*) - count(Publicacion_Visibilidad_Cod) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Visibilidad_Desc' AS "column", count(*) AS rows, count(*) - count(Publicacion_Visibilidad_Desc) AS nulls, count(*) FILTER (WHERE trim(Publicacion_Visibilidad_Desc) = '') AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Visibilidad_Porcentaje' AS "column", count(*) AS rows, count(*) - count(Publicacion_Visibilidad_Porcentaje) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
UNION ALL
SELECT 'Publicacion_Visibilidad_Precio' AS "column", count(*) AS rows, count(*) - count(Publicacion_Visibilidad_Precio) AS nulls, CAST(0 AS BIGINT) AS blanks FROM maestra
