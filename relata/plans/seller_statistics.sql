-- Top five per calendar quarter in six rankings: sellers by units sold, by invoiced amount, by mean stars and by
-- units unsold at the quarter's end, buyers by purchases, listings by valid bids; ties go to the smaller entity text.
WITH sellers AS (
    SELECT code, CASE WHEN companies = 1 AND persons = 0 THEN 'C' || cuit ELSE 'P' || CAST(dni AS VARCHAR) END AS entity
    FROM (SELECT Publicacion_Cod AS code, count(DISTINCT Publ_Empresa_Cuit) AS companies, min(Publ_Empresa_Cuit) AS cuit,
                 count(DISTINCT Publ_Cli_Dni) AS persons, min(Publ_Cli_Dni) AS dni
          FROM maestra GROUP BY 1)
    WHERE (companies = 1 AND persons = 0) OR (persons = 1 AND companies = 0)
), purchases AS (
    SELECT *, CAST(year(comp_fecha) AS VARCHAR) || '-Q' || CAST(quarter(comp_fecha) AS VARCHAR) AS period
    FROM (SELECT DISTINCT * FROM compras) WHERE comp_cantidad > 0
), units AS (
    SELECT period, entity, CAST(sum(comp_cantidad) AS DOUBLE) AS value, 'seller_units' AS ranking
    FROM purchases JOIN sellers ON purchases.comp_idPublicacion = sellers.code GROUP BY 1, 2
), billed AS (
    SELECT period, entity, CAST(sum(fact_total) AS DOUBLE) AS value, 'seller_billed' AS ranking
    FROM (SELECT CAST(year(fact_fecha) AS VARCHAR) || '-Q' || CAST(quarter(fact_fecha) AS VARCHAR) AS period,
                 CASE WHEN fact_cuitVendedor IS NOT NULL THEN 'C' || fact_cuitVendedor
                      WHEN fact_dniVendedor IS NOT NULL THEN 'P' || CAST(fact_dniVendedor AS VARCHAR) END AS entity,
                 fact_total
          FROM (SELECT DISTINCT * FROM facturas) WHERE fact_total IS NOT NULL)
    WHERE entity IS NOT NULL GROUP BY 1, 2
), buyers AS (
    SELECT period, CAST(comp_dniComprador AS VARCHAR) AS entity, CAST(count(*) AS DOUBLE) AS value,
           'buyer_purchases' AS ranking
    FROM purchases WHERE comp_dniComprador IS NOT NULL GROUP BY 1, 2
), bids AS (
    SELECT CAST(year(ofer_fecha) AS VARCHAR) || '-Q' || CAST(quarter(ofer_fecha) AS VARCHAR) AS period,
           CAST(ofer_idPublicacion AS VARCHAR) AS entity, CAST(count(*) AS DOUBLE) AS value, 'listing_bids' AS ranking
    FROM (SELECT DISTINCT * FROM ofertas) WHERE ofer_monto > 0 AND ofer_dniOferente IS NOT NULL GROUP BY 1, 2
), stock AS (
    SELECT Publicacion_Cod AS code, max(Publicacion_Stock) AS stock FROM maestra
    WHERE Publicacion_Stock IS NOT NULL GROUP BY 1
), unsold AS (
    SELECT period, entity, CAST(sum(greatest(stock - coalesce(sold, 0), 0)) AS DOUBLE) AS value,
           'seller_unsold_units' AS ranking
    FROM (SELECT quarters.period, entity, code, any_value(stock) AS stock, sum(comp_cantidad) AS sold
          FROM stock JOIN sellers USING (code) CROSS JOIN (SELECT DISTINCT period FROM purchases) AS quarters
          LEFT JOIN purchases ON purchases.comp_idPublicacion = code AND purchases.period <= quarters.period
          GROUP BY 1, 2, 3)
    GROUP BY 1, 2
), stars AS (
    SELECT CAST(year(comp_fecha) AS VARCHAR) || '-Q' || CAST(quarter(comp_fecha) AS VARCHAR) AS period, entity,
           avg(CAST(cali_cantEstrellas AS DOUBLE)) AS value, 'seller_stars' AS ranking
    FROM calificaciones
    JOIN (SELECT DISTINCT comp_id, comp_idPublicacion, comp_fecha FROM compras) AS bought ON cali_idCompra = comp_id
    JOIN sellers ON comp_idPublicacion = code
    WHERE cali_cantEstrellas BETWEEN 1 AND 5 GROUP BY 1, 2
), measures AS (
    SELECT * FROM units UNION ALL SELECT * FROM billed UNION ALL SELECT * FROM buyers
    UNION ALL SELECT * FROM bids UNION ALL SELECT * FROM unsold UNION ALL SELECT * FROM stars
)
SELECT period, ranking, CAST(rank AS INTEGER) AS rank, entity, value FROM (
    SELECT *, row_number() OVER (PARTITION BY period, ranking ORDER BY value DESC, entity ASC) AS rank FROM measures)
WHERE rank <= 5
