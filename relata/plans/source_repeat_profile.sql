-- Rows, distinct rows and exact repeats of each input table (NULLs equal).
SELECT "table", rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'maestra' AS "table", (SELECT count(*) FROM maestra) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM maestra)) AS distinct_rows
UNION ALL SELECT 'maestra_delta', (SELECT count(*) FROM maestra_delta),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM maestra_delta))
UNION ALL SELECT 'compras', (SELECT count(*) FROM compras), (SELECT count(*) FROM (SELECT DISTINCT * FROM compras))
UNION ALL SELECT 'ofertas', (SELECT count(*) FROM ofertas), (SELECT count(*) FROM (SELECT DISTINCT * FROM ofertas))
UNION ALL SELECT 'calificaciones', (SELECT count(*) FROM calificaciones),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM calificaciones))
UNION ALL SELECT 'facturas', (SELECT count(*) FROM facturas), (SELECT count(*) FROM (SELECT DISTINCT * FROM facturas))
UNION ALL SELECT 'factura_items', (SELECT count(*) FROM factura_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM factura_items))
) AS counts
