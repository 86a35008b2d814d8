-- Listings sold by a person and never by a company, which the migration leaves out.
SELECT Publicacion_Cod AS code, count(DISTINCT Publ_Cli_Dni) AS seller_dnis, count(*) AS rows,
       count(Cli_Dni) AS sales
FROM maestra
GROUP BY Publicacion_Cod
HAVING count(Publ_Cli_Dni) > 0 AND count(Publ_Empresa_Cuit) = 0
