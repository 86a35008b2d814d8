-- Per invoice: distinct lines, their amount, and whether the invoice total matches it exactly.
WITH invoices AS (
    SELECT DISTINCT fact_id, fact_total FROM facturas
), lines AS (
    SELECT item_idFactura AS fact_id, count(*) AS n, sum(item_monto * item_cantidad) AS amount
    FROM (SELECT DISTINCT * FROM factura_items) GROUP BY 1
)
SELECT fact_id, CAST(coalesce(n, 0) AS BIGINT) AS lines,
       CAST(coalesce(amount, 0) AS DECIMAL(38, 2)) AS lines_amount, fact_total,
       fact_total = CAST(coalesce(amount, 0) AS DECIMAL(38, 2)) AS matches
FROM invoices LEFT JOIN lines USING (fact_id)
