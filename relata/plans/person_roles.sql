-- Per person: rows as buyer, distinct listings sold, and whether the person only sells.
WITH roles AS (
    SELECT Cli_Dni AS dni, 1 AS buyer, CAST(NULL AS BIGINT) AS code FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT Publ_Cli_Dni, 0, Publicacion_Cod FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
)
SELECT dni, CAST(sum(buyer) AS BIGINT) AS buyer_rows, count(DISTINCT code) AS sold_listings,
       sum(buyer) = 0 AS only_sells
FROM roles GROUP BY dni
