-- Exact category spellings, the folded category each belongs to, and row counts of both.
WITH spellings AS (
    SELECT Publicacion_Rubro_Descripcion AS spelling, count(*) AS rows
    FROM maestra WHERE Publicacion_Rubro_Descripcion IS NOT NULL GROUP BY 1
)
SELECT spelling,
       min(spelling) OVER (PARTITION BY lower(rtrim(spelling))) AS category,
       rows,
       CAST(sum(rows) OVER (PARTITION BY lower(rtrim(spelling))) AS BIGINT) AS category_rows
FROM spellings
