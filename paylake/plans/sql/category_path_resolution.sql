-- category path resolution: DuckDB statement of the expected rows.
WITH RECURSIVE walk(CategoryCode, cur, parent, names, seen, status) AS (
  SELECT CategoryCode, CategoryCode, ParentCode, [CategoryName], [CategoryCode],
         CASE WHEN ParentCode IS NULL THEN 'ok' END FROM company_categories
  UNION ALL
  SELECT w.CategoryCode, w.parent, p.ParentCode, list_prepend(p.CategoryName, w.names), list_append(w.seen, w.parent),
    CASE WHEN p.CategoryCode IS NULL OR list_contains(w.seen, w.parent) THEN 'broken' WHEN p.ParentCode IS NULL THEN 'ok' END
  FROM walk w LEFT JOIN company_categories p ON p.CategoryCode = w.parent
  WHERE w.status IS NULL
)
SELECT CategoryCode, CASE WHEN status = 'ok' THEN array_to_string(names, ' > ') END AS path,
  CASE WHEN status = 'ok' THEN CAST(len(names) AS INTEGER) END AS depth, CASE WHEN status = 'ok' THEN cur END AS root_code,
  status = 'broken' AS broken
FROM walk WHERE status IS NOT NULL
