-- Payment methods: distinct trimmed names compared lower-cased, numbered in lower-cased order.
WITH methods AS (
    SELECT lower(trim(fact_medioPago)) AS k, min(trim(fact_medioPago)) AS spelling
    FROM facturas WHERE fact_medioPago IS NOT NULL AND trim(fact_medioPago) <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS medi_id, spelling AS medi_descripcion FROM methods
