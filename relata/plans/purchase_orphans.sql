-- Purchases per first reason they cannot be linked to the extract, or 'ok'; zero counts included.
WITH purchases AS (
    SELECT DISTINCT * FROM compras
), listings AS (
    SELECT Publicacion_Cod AS code, count(Publ_Empresa_Cuit) AS company_rows FROM maestra GROUP BY 1
), people AS (
    SELECT Cli_Dni AS dni FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION SELECT Publ_Cli_Dni FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
), classified AS (
    SELECT CASE WHEN listings.code IS NULL THEN 'listing_unknown'
                WHEN listings.company_rows = 0 THEN 'listing_by_person'
                WHEN purchases.comp_dniComprador IS NULL THEN 'buyer_null'
                WHEN people.dni IS NULL THEN 'buyer_unknown'
                ELSE 'ok' END AS reason
    FROM purchases
    LEFT JOIN listings ON purchases.comp_idPublicacion = listings.code
    LEFT JOIN people ON purchases.comp_dniComprador = people.dni
), reasons AS (
    SELECT * FROM (VALUES ('listing_unknown'), ('listing_by_person'), ('buyer_null'), ('buyer_unknown'), ('ok'))
        AS t(reason)
)
SELECT reasons.reason, count(classified.reason) AS purchases
FROM reasons LEFT JOIN classified USING (reason) GROUP BY reasons.reason
