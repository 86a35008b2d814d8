-- The leading valid bid per listing over the whole export: highest, then earliest, then smallest id.
WITH bids AS (
    SELECT DISTINCT * FROM ofertas WHERE ofer_monto > 0 AND ofer_dniOferente IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ofer_idPublicacion ORDER BY ofer_monto DESC, ofer_fecha, ofer_id) AS rn,
           count(*) OVER (PARTITION BY ofer_idPublicacion) AS n
    FROM bids
)
SELECT ofer_idPublicacion AS code, n AS bids, ofer_monto AS top_bid, ofer_dniOferente AS leader_dni,
       ofer_fecha AS leader_at
FROM ranked WHERE rn = 1
