-- Folded usernames shared by several people, several legal names, or a person and a company.
WITH usernames AS (
    SELECT DISTINCT replace(substring(Publ_Empresa_Razon_Social, 1, 50), 'º:', '') AS username,
           CAST(NULL AS BIGINT) AS dni, Publ_Empresa_Razon_Social AS razon
    FROM maestra WHERE Publ_Empresa_Razon_Social IS NOT NULL
    UNION
    SELECT replace(lower(substring(Cli_Nombre, 1, 50) || substring(Cli_Apeliido, 1, 50)), ' ', ''), Cli_Dni, NULL
    FROM maestra WHERE Cli_Dni IS NOT NULL
    UNION
    SELECT replace(lower(substring(Publ_Cli_Nombre, 1, 50) || substring(Publ_Cli_Apeliido, 1, 50)), ' ', ''),
           Publ_Cli_Dni, NULL
    FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
), grouped AS (
    SELECT min(username) AS username, count(DISTINCT dni) AS people, count(DISTINCT razon) AS companies
    FROM usernames WHERE username IS NOT NULL GROUP BY lower(rtrim(username))
)
SELECT username, people, companies, people > 0 AND companies > 0 AS in_both
FROM grouped WHERE people > 1 OR companies > 1 OR (people > 0 AND companies > 0)
