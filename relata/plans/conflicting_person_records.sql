-- National ids whose person columns (names, e-mail, address) differ across rows.
WITH people AS (
    SELECT Cli_Dni AS dni, Cli_Nombre AS n, Cli_Apeliido AS a, Cli_Mail AS m, Cli_Dom_Calle AS c,
           Cli_Nro_Calle AS nr, Cli_Piso AS p, Cli_Depto AS d, Cli_Cod_Postal AS z
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION ALL
    SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle,
           Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
), tuples AS (
    SELECT dni, n, a, m, c, nr, p, d, z, count(*) AS k FROM people GROUP BY ALL
)
SELECT dni, count(*) AS variants, CAST(sum(k) AS BIGINT) AS rows FROM tuples GROUP BY dni HAVING count(*) > 1
