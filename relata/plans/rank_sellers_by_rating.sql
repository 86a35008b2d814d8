-- Every rated seller's rank in each quarter, by mean stars, number of ratings and seller.
WITH sellers AS (
    SELECT Publicacion_Cod AS code, count(DISTINCT Publ_Empresa_Cuit) AS companies, min(Publ_Empresa_Cuit) AS cuit,
           count(DISTINCT Publ_Cli_Dni) AS persons, min(Publ_Cli_Dni) AS dni
    FROM maestra GROUP BY 1
), single AS (
    SELECT code, CASE WHEN companies = 1 THEN 'company' ELSE 'person' END AS seller_kind,
           CASE WHEN companies = 1 THEN cuit ELSE CAST(dni AS VARCHAR) END AS seller
    FROM sellers WHERE companies + persons = 1
), rated AS (
    SELECT CAST(date_trunc('quarter', comp_fecha) AS DATE) AS quarter, seller_kind, seller, count(*) AS ratings,
           avg(CAST(cali_cantEstrellas AS DOUBLE)) AS avg_stars
    FROM calificaciones
    JOIN (SELECT DISTINCT comp_id, comp_idPublicacion, comp_fecha FROM compras) AS bought ON cali_idCompra = comp_id
    JOIN single ON comp_idPublicacion = code
    WHERE cali_cantEstrellas BETWEEN 1 AND 5 GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY quarter ORDER BY avg_stars DESC, ratings DESC, seller_kind, seller)
               AS INTEGER) AS rank
FROM rated
