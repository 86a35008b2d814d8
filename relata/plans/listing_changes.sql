-- Every listing code of the later extract as new, changed or same against the first extract.
WITH delta_tuples AS (
    SELECT DISTINCT Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod, Publ_Empresa_Cuit, Publ_Cli_Dni, 1 AS in_delta, 0 AS in_first FROM maestra_delta
), first_tuples AS (
    SELECT DISTINCT Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod, Publ_Empresa_Cuit, Publ_Cli_Dni, 0 AS in_delta, 1 AS in_first FROM maestra
    WHERE Publicacion_Cod IN (SELECT Publicacion_Cod FROM maestra_delta)
), tuples AS (
    SELECT Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod, Publ_Empresa_Cuit, Publ_Cli_Dni, max(in_delta) AS d, max(in_first) AS f
    FROM (SELECT * FROM delta_tuples UNION ALL SELECT * FROM first_tuples)
    GROUP BY Publicacion_Cod, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod, Publ_Empresa_Cuit, Publ_Cli_Dni
), per_code AS (
    SELECT Publicacion_Cod, sum(f) AS first_count, count(*) FILTER (WHERE d <> f) AS differing FROM tuples GROUP BY 1
), delta_rows AS (
    SELECT Publicacion_Cod, count(*) AS delta_rows FROM maestra_delta GROUP BY 1
)
SELECT Publicacion_Cod AS code,
       CASE WHEN first_count = 0 THEN 'new' WHEN differing > 0 THEN 'changed' ELSE 'same' END AS change, delta_rows
FROM per_code JOIN delta_rows USING (Publicacion_Cod)
