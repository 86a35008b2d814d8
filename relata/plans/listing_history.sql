-- Runs of equal states of each listing over the extracts that agree about it.
WITH extracts AS (
    SELECT 0 AS lote, * FROM maestra UNION ALL BY NAME SELECT * FROM maestra_lotes
), states AS (
    SELECT DISTINCT lote, Publicacion_Cod AS code, Publicacion_Descripcion AS title, Publicacion_Stock AS stock,
           Publicacion_Fecha AS start, Publicacion_Fecha_Venc AS expiry, Publicacion_Precio AS price, Publicacion_Tipo AS type,
           Publicacion_Estado AS status, Publicacion_Rubro_Descripcion AS category, Publicacion_Visibilidad_Cod AS tier,
           Publ_Empresa_Cuit AS cuit, Publ_Cli_Dni AS seller_dni
    FROM extracts
), agreed AS (
    SELECT * FROM states QUALIFY count(*) OVER (PARTITION BY code, lote) = 1
), compared AS (
    SELECT *, lag(lote) OVER w AS earlier,
           (title, stock, start, expiry, price, type, status, category, tier, cuit, seller_dni) IS NOT DISTINCT FROM
           (lag(title) OVER w, lag(stock) OVER w, lag(start) OVER w, lag(expiry) OVER w, lag(price) OVER w, lag(type) OVER w,
            lag(status) OVER w, lag(category) OVER w, lag(tier) OVER w, lag(cuit) OVER w, lag(seller_dni) OVER w) AS same
    FROM agreed WINDOW w AS (PARTITION BY code ORDER BY lote)
)
SELECT code, title, stock, start, expiry, price, type, status, category, tier, cuit, seller_dni, lote AS from_lote,
       lead(lote) OVER (PARTITION BY code ORDER BY lote) AS until_lote
FROM compared WHERE earlier IS NULL OR NOT same
