-- Units sold against stock for every listing code with exactly one known stock.
WITH stock AS (
    SELECT Publicacion_Cod AS code, min(Publicacion_Stock) AS stock FROM maestra
    WHERE Publicacion_Stock IS NOT NULL GROUP BY 1 HAVING count(DISTINCT Publicacion_Stock) = 1
), sold AS (
    SELECT comp_idPublicacion AS code, count(*) AS purchases, sum(comp_cantidad) AS units
    FROM (SELECT DISTINCT * FROM compras) WHERE comp_cantidad > 0 GROUP BY 1
)
SELECT code, stock, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(units, 0) AS BIGINT) AS sold,
       coalesce(units, 0) > stock AS oversold
FROM stock LEFT JOIN sold USING (code)
