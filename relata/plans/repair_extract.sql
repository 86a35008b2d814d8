-- Every row with the most frequent record of its listing, and of the people, company and tier it then names.
WITH people AS (
  SELECT Cli_Dni AS Dni, Cli_Nombre AS Nombre, Cli_Apeliido AS Apeliido, Cli_Mail AS Mail, Cli_Dom_Calle AS Dom_Calle, Cli_Nro_Calle AS Nro_Calle, Cli_Piso AS Piso, Cli_Depto AS Depto, Cli_Cod_Postal AS Cod_Postal FROM maestra
  UNION ALL
  SELECT Publ_Cli_Dni, Publ_Cli_Nombre, Publ_Cli_Apeliido, Publ_Cli_Mail, Publ_Cli_Dom_Calle, Publ_Cli_Nro_Calle, Publ_Cli_Piso, Publ_Cli_Depto, Publ_Cli_Cod_Postal FROM maestra
),
person AS (
  SELECT Dni, Nombre, Apeliido, Mail, Dom_Calle, Nro_Calle, Piso, Depto, Cod_Postal
  FROM people
  WHERE Dni IS NOT NULL
  GROUP BY Dni, Nombre, Apeliido, Mail, Dom_Calle, Nro_Calle, Piso, Depto, Cod_Postal
  QUALIFY row_number() OVER (PARTITION BY Dni ORDER BY count(*) DESC, Nombre NULLS LAST, Apeliido NULLS LAST, Mail NULLS LAST, Dom_Calle NULLS LAST, Nro_Calle NULLS LAST, Piso NULLS LAST, Depto NULLS LAST, Cod_Postal NULLS LAST) = 1
),
company AS (
  SELECT Publ_Empresa_Cuit, Publ_Empresa_Razon_Social, Publ_Empresa_Mail, Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto, Publ_Empresa_Cod_Postal
  FROM maestra
  WHERE Publ_Empresa_Cuit IS NOT NULL
  GROUP BY Publ_Empresa_Cuit, Publ_Empresa_Razon_Social, Publ_Empresa_Mail, Publ_Empresa_Dom_Calle, Publ_Empresa_Nro_Calle, Publ_Empresa_Piso, Publ_Empresa_Depto, Publ_Empresa_Cod_Postal
  QUALIFY row_number() OVER (PARTITION BY Publ_Empresa_Cuit ORDER BY count(*) DESC, Publ_Empresa_Razon_Social NULLS LAST, Publ_Empresa_Mail NULLS LAST, Publ_Empresa_Dom_Calle NULLS LAST, Publ_Empresa_Nro_Calle NULLS LAST, Publ_Empresa_Piso NULLS LAST, Publ_Empresa_Depto NULLS LAST, Publ_Empresa_Cod_Postal NULLS LAST) = 1
),
tier AS (
  SELECT Publicacion_Visibilidad_Cod, Publicacion_Visibilidad_Desc, Publicacion_Visibilidad_Porcentaje, Publicacion_Visibilidad_Precio
  FROM maestra
  WHERE Publicacion_Visibilidad_Cod IS NOT NULL
  GROUP BY Publicacion_Visibilidad_Cod, Publicacion_Visibilidad_Desc, Publicacion_Visibilidad_Porcentaje, Publicacion_Visibilidad_Precio
  QUALIFY row_number() OVER (PARTITION BY Publicacion_Visibilidad_Cod ORDER BY count(*) DESC, Publicacion_Visibilidad_Desc NULLS LAST, Publicacion_Visibilidad_Porcentaje NULLS LAST, Publicacion_Visibilidad_Precio NULLS LAST) = 1
),
listing AS (
  SELECT Publicacion_Cod, Publ_Cli_Dni, Publ_Empresa_Cuit, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod
  FROM maestra
  WHERE Publicacion_Cod IS NOT NULL
  GROUP BY Publicacion_Cod, Publ_Cli_Dni, Publ_Empresa_Cuit, Publicacion_Descripcion, Publicacion_Stock, Publicacion_Fecha, Publicacion_Fecha_Venc, Publicacion_Precio, Publicacion_Tipo, Publicacion_Estado, Publicacion_Rubro_Descripcion, Publicacion_Visibilidad_Cod
  QUALIFY row_number() OVER (PARTITION BY Publicacion_Cod ORDER BY count(*) DESC, Publ_Cli_Dni NULLS LAST, Publ_Empresa_Cuit NULLS LAST, Publicacion_Descripcion NULLS LAST, Publicacion_Stock NULLS LAST, Publicacion_Fecha NULLS LAST, Publicacion_Fecha_Venc NULLS LAST, Publicacion_Precio NULLS LAST, Publicacion_Tipo NULLS LAST, Publicacion_Estado NULLS LAST, Publicacion_Rubro_Descripcion NULLS LAST, Publicacion_Visibilidad_Cod NULLS LAST) = 1
)
SELECT
  m.Cli_Dni,
  if(m.Cli_Dni IS NULL, m.Cli_Nombre, b.Nombre) AS Cli_Nombre,
  if(m.Cli_Dni IS NULL, m.Cli_Apeliido, b.Apeliido) AS Cli_Apeliido,
  if(m.Cli_Dni IS NULL, m.Cli_Mail, b.Mail) AS Cli_Mail,
  if(m.Cli_Dni IS NULL, m.Cli_Dom_Calle, b.Dom_Calle) AS Cli_Dom_Calle,
  if(m.Cli_Dni IS NULL, m.Cli_Nro_Calle, b.Nro_Calle) AS Cli_Nro_Calle,
  if(m.Cli_Dni IS NULL, m.Cli_Piso, b.Piso) AS Cli_Piso,
  if(m.Cli_Dni IS NULL, m.Cli_Depto, b.Depto) AS Cli_Depto,
  if(m.Cli_Dni IS NULL, m.Cli_Cod_Postal, b.Cod_Postal) AS Cli_Cod_Postal,
  l.Publ_Cli_Dni,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Nombre, s.Nombre) AS Publ_Cli_Nombre,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Apeliido, s.Apeliido) AS Publ_Cli_Apeliido,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Mail, s.Mail) AS Publ_Cli_Mail,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Dom_Calle, s.Dom_Calle) AS Publ_Cli_Dom_Calle,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Nro_Calle, s.Nro_Calle) AS Publ_Cli_Nro_Calle,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Piso, s.Piso) AS Publ_Cli_Piso,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Depto, s.Depto) AS Publ_Cli_Depto,
  if(l.Publ_Cli_Dni IS NULL, m.Publ_Cli_Cod_Postal, s.Cod_Postal) AS Publ_Cli_Cod_Postal,
  l.Publ_Empresa_Cuit,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Razon_Social, c.Publ_Empresa_Razon_Social) AS Publ_Empresa_Razon_Social,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Mail, c.Publ_Empresa_Mail) AS Publ_Empresa_Mail,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Dom_Calle, c.Publ_Empresa_Dom_Calle) AS Publ_Empresa_Dom_Calle,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Nro_Calle, c.Publ_Empresa_Nro_Calle) AS Publ_Empresa_Nro_Calle,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Piso, c.Publ_Empresa_Piso) AS Publ_Empresa_Piso,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Depto, c.Publ_Empresa_Depto) AS Publ_Empresa_Depto,
  if(l.Publ_Empresa_Cuit IS NULL, m.Publ_Empresa_Cod_Postal, c.Publ_Empresa_Cod_Postal) AS Publ_Empresa_Cod_Postal,
  m.Publicacion_Cod,
  l.Publicacion_Descripcion,
  l.Publicacion_Stock,
  l.Publicacion_Fecha,
  l.Publicacion_Fecha_Venc,
  l.Publicacion_Precio,
  l.Publicacion_Tipo,
  l.Publicacion_Estado,
  l.Publicacion_Rubro_Descripcion,
  l.Publicacion_Visibilidad_Cod,
  if(l.Publicacion_Visibilidad_Cod IS NULL, m.Publicacion_Visibilidad_Desc, t.Publicacion_Visibilidad_Desc) AS Publicacion_Visibilidad_Desc,
  if(l.Publicacion_Visibilidad_Cod IS NULL, m.Publicacion_Visibilidad_Porcentaje, t.Publicacion_Visibilidad_Porcentaje) AS Publicacion_Visibilidad_Porcentaje,
  if(l.Publicacion_Visibilidad_Cod IS NULL, m.Publicacion_Visibilidad_Precio, t.Publicacion_Visibilidad_Precio) AS Publicacion_Visibilidad_Precio
FROM maestra m
JOIN listing l USING (Publicacion_Cod)
LEFT JOIN person s ON s.Dni = l.Publ_Cli_Dni
LEFT JOIN person b ON b.Dni = m.Cli_Dni
LEFT JOIN company c ON c.Publ_Empresa_Cuit = l.Publ_Empresa_Cuit
LEFT JOIN tier t ON t.Publicacion_Visibilidad_Cod = l.Publicacion_Visibilidad_Cod
