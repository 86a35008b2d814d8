-- The highest valid bid of every auction listing: ties to the earliest bid, then the smallest id.
WITH auctions AS (
    SELECT Publicacion_Cod AS code FROM maestra GROUP BY 1
    HAVING count(*) = count(*) FILTER (WHERE lower(rtrim(Publicacion_Tipo)) = 'subasta')
), bids AS (
    SELECT DISTINCT * FROM ofertas WHERE ofer_monto > 0 AND ofer_dniOferente IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ofer_idPublicacion ORDER BY ofer_monto DESC, ofer_fecha, ofer_id) AS rn,
           count(*) OVER (PARTITION BY ofer_idPublicacion) AS n
    FROM bids WHERE ofer_idPublicacion IN (SELECT code FROM auctions)
)
SELECT ofer_idPublicacion AS code, n AS bids, ofer_monto AS winning_bid, ofer_dniOferente AS winner_dni,
       ofer_fecha AS won_at
FROM ranked WHERE rn = 1
