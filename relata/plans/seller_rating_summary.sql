-- Ratings each single seller received through purchases of its listings.
WITH purchases AS (
    SELECT DISTINCT comp_id, comp_idPublicacion FROM compras
), sellers AS (
    SELECT Publicacion_Cod AS code, count(DISTINCT Publ_Empresa_Cuit) AS companies, min(Publ_Empresa_Cuit) AS cuit,
           count(DISTINCT Publ_Cli_Dni) AS persons, min(Publ_Cli_Dni) AS dni
    FROM maestra GROUP BY 1
), single AS (
    SELECT code,
           CASE WHEN companies = 1 AND persons = 0 THEN 'company' ELSE 'person' END AS seller_kind,
           CASE WHEN companies = 1 AND persons = 0 THEN cuit ELSE CAST(dni AS VARCHAR) END AS seller
    FROM sellers WHERE (companies = 1 AND persons = 0) OR (persons = 1 AND companies = 0)
), rated AS (
    SELECT cali_cantEstrellas AS stars, seller_kind, seller
    FROM calificaciones
    JOIN purchases ON calificaciones.cali_idCompra = purchases.comp_id
    JOIN single ON purchases.comp_idPublicacion = single.code
    WHERE cali_cantEstrellas BETWEEN 1 AND 5
)
SELECT seller_kind, seller, count(*) AS ratings, avg(CAST(stars AS DOUBLE)) AS avg_stars,
       count(*) FILTER (WHERE stars = 5) / count(*) AS five_star_share
FROM rated GROUP BY seller_kind, seller
