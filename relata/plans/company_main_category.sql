-- Each company's category with most rows; ties to the smallest folded value, NULL last.
WITH counts AS (
    SELECT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded,
           count(*) AS n, min(Publicacion_Rubro_Descripcion) AS spelling
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cuit ORDER BY n DESC, folded ASC NULLS LAST) AS rn,
           max(n) OVER (PARTITION BY cuit) AS top, sum(n) OVER (PARTITION BY cuit) AS total
    FROM counts
), ties AS (
    SELECT cuit, count(*) FILTER (WHERE n = top) AS at_top FROM ranked GROUP BY cuit
)
SELECT ranked.cuit, spelling AS main_category, n AS main_rows, CAST(total AS BIGINT) AS total_rows,
       at_top > 1 AS tied
FROM ranked JOIN ties USING (cuit)
WHERE rn = 1
