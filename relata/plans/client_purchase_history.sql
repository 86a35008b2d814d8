-- Per buyer: purchases, units, listings, first and last purchase, spending at known prices, unpriced purchases.
WITH purchases AS (
    SELECT DISTINCT * FROM compras
), prices AS (
    SELECT Publicacion_Cod AS code, min(Publicacion_Precio) AS price FROM maestra
    GROUP BY 1 HAVING count(DISTINCT Publicacion_Precio) = 1
)
SELECT comp_dniComprador AS dni, count(*) AS purchases, CAST(sum(comp_cantidad) AS BIGINT) AS units,
       count(DISTINCT comp_idPublicacion) AS listings, min(comp_fecha) AS first_purchase,
       max(comp_fecha) AS last_purchase,
       CAST(coalesce(sum(comp_cantidad * price), 0) AS DECIMAL(38, 2)) AS spent,
       count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM purchases LEFT JOIN prices ON purchases.comp_idPublicacion = prices.code
WHERE comp_dniComprador IS NOT NULL AND comp_cantidad > 0
GROUP BY comp_dniComprador
