-- Every company's distinct folded categories, shown by their smallest spelling, joined by ', '.
WITH spellings AS (
    SELECT lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded, min(Publicacion_Rubro_Descripcion) AS spelling
    FROM maestra WHERE Publicacion_Rubro_Descripcion IS NOT NULL GROUP BY 1
), pairs AS (
    SELECT DISTINCT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL AND Publicacion_Rubro_Descripcion IS NOT NULL
), lists AS (
    SELECT cuit, string_agg(spelling, ', ' ORDER BY pairs.folded) AS categories, count(*) AS n
    FROM pairs JOIN spellings USING (folded) GROUP BY cuit
), companies AS (
    SELECT DISTINCT Publ_Empresa_Cuit AS cuit FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
)
SELECT companies.cuit, lists.categories, CAST(coalesce(lists.n, 0) AS INTEGER) AS n_categories
FROM companies LEFT JOIN lists USING (cuit)
