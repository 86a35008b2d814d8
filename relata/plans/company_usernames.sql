-- Username of every distinct company legal name: first 50 characters, every 'º:' removed.
SELECT razon_social, replace(substring(razon_social, 1, 50), 'º:', '') AS username
FROM (SELECT DISTINCT Publ_Empresa_Razon_Social AS razon_social
      FROM maestra WHERE Publ_Empresa_Razon_Social IS NOT NULL) AS names
