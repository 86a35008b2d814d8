-- Names of one kind that one inserted, deleted or replaced character joins, and how often each is used.
WITH rows AS (
    SELECT * FROM maestra UNION ALL SELECT * FROM maestra_delta
), named AS (
    SELECT 'street' AS kind, Cli_Dom_Calle AS name FROM rows
    UNION ALL SELECT 'street', Publ_Cli_Dom_Calle FROM rows
    UNION ALL SELECT 'street', Publ_Empresa_Dom_Calle FROM rows
    UNION ALL SELECT 'category', Publicacion_Rubro_Descripcion FROM rows
    UNION ALL SELECT 'company', Publ_Empresa_Razon_Social FROM rows
), uses AS (
    SELECT kind, lower(rtrim(name)) AS name, count(*) AS uses FROM named WHERE trim(name) <> '' GROUP BY ALL
), places AS (
    SELECT kind, name, unnest(range(1, length(name) + 1)) AS i FROM uses
), cut AS (
    SELECT kind, name, i, substring(name, 1, i - 1) || substring(name, i + 1) AS rest FROM places
), pairs AS (
    SELECT a.kind, a.name, b.name AS near FROM cut a JOIN cut b USING (kind, i, rest) WHERE a.name < b.name
    UNION
    SELECT cut.kind, least(cut.name, uses.name), greatest(cut.name, uses.name)
    FROM cut JOIN uses ON cut.kind = uses.kind AND cut.rest = uses.name
)
SELECT pairs.kind, pairs.name, near, a.uses AS name_uses, b.uses AS near_uses
FROM pairs JOIN uses a ON pairs.kind = a.kind AND pairs.name = a.name JOIN uses b ON pairs.kind = b.kind AND near = b.name
