-- Main category by rows against main category by distinct listings, per company.
WITH rows_counted AS (
    SELECT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded,
           count(*) AS n, min(Publicacion_Rubro_Descripcion) AS spelling
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1, 2
), listings_counted AS (
    SELECT Publ_Empresa_Cuit AS cuit, lower(rtrim(Publicacion_Rubro_Descripcion)) AS folded,
           count(DISTINCT Publicacion_Cod) AS n, min(Publicacion_Rubro_Descripcion) AS spelling
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1, 2
), by_rows AS (
    SELECT cuit, folded, spelling FROM (
        SELECT *, row_number() OVER (PARTITION BY cuit ORDER BY n DESC, folded ASC NULLS LAST) AS rn
        FROM rows_counted) WHERE rn = 1
), by_listings AS (
    SELECT cuit, folded, spelling FROM (
        SELECT *, row_number() OVER (PARTITION BY cuit ORDER BY n DESC, folded ASC NULLS LAST) AS rn
        FROM listings_counted) WHERE rn = 1
)
SELECT r.cuit, r.spelling AS by_rows, l.spelling AS by_listings, r.folded IS DISTINCT FROM l.folded AS differs
FROM by_rows r JOIN by_listings l USING (cuit)
