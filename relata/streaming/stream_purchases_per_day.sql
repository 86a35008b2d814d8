-- Purchases and units per calendar day over the whole export, copies of a purchase merged.
SELECT CAST(comp_fecha AS DATE) AS day, count(*) AS purchases, CAST(sum(comp_cantidad) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM compras) GROUP BY 1
