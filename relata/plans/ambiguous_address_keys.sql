-- Street-and-number keys shared by several distinct addresses, with the parties using them.
WITH tuples AS (
    SELECT Cli_Dom_Calle AS c, Cli_Nro_Calle AS n, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z,
           'P' || Cli_Dni AS party
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal,
           'P' || Publ_Cli_Dni
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
    UNION ALL
    SELECT Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto,
           Publ_Empresa_Cod_Postal, 'C' || Publ_Empresa_Cuit
    FROM maestra WHERE Publ_Empresa_Cuit IS NOT NULL
), addresses AS (
    SELECT lower(rtrim(c)) AS fc, n, min(c) AS c
    FROM tuples WHERE c IS NOT NULL AND n IS NOT NULL
    GROUP BY lower(rtrim(c)), n, p, lower(rtrim(d)), lower(rtrim(z))
), shared AS (
    SELECT fc, n, min(c) AS street, count(*) AS addresses FROM addresses GROUP BY fc, n HAVING count(*) > 1
), parties AS (
    SELECT lower(rtrim(c)) AS fc, n, count(DISTINCT party) AS parties
    FROM tuples WHERE c IS NOT NULL AND n IS NOT NULL GROUP BY 1, 2
)
SELECT street, n AS number, addresses, CAST(coalesce(parties, 0) AS BIGINT) AS parties
FROM shared LEFT JOIN parties USING (fc, n)
