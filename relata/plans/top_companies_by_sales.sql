-- The ten company sellers with most sales (rows with a buyer), ties by tax id.
WITH per_company AS (
    SELECT Publ_Empresa_Cuit AS cuit, count(Cli_Dni) AS sales, count(DISTINCT Publicacion_Cod) AS listings
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, cuit ASC) AS INTEGER) AS rank, cuit, sales, listings
FROM per_company
ORDER BY sales DESC, cuit ASC
LIMIT 10
