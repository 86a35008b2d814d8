-- Username of every distinct (first, last) name of present buyers and person sellers.
WITH names AS (
    SELECT Cli_Nombre AS nombre, Cli_Apeliido AS apellido FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION
    SELECT Publ_Cli_Nombre, Publ_Cli_Apeliido FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
)
SELECT nombre, apellido,
       replace(lower(substring(nombre, 1, 50) || substring(apellido, 1, 50)), ' ', '') AS username
FROM names
