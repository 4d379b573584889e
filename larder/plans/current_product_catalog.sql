-- Each product's open version: latest start date row when it is not a delete, starting where
-- the run of equal non-delete rows ending at it starts.
WITH src AS (
    SELECT *, coalesce(lower(DeleteFlag) = 'true', false) AS is_del
    FROM product_changes
    WHERE ProductID IS NOT NULL AND StartDate IS NOT NULL
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ProductID, StartDate
                                     ORDER BY ingested_at DESC, source_file DESC, sheet_name DESC) AS rn
        FROM src) WHERE rn = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY StartDate DESC) AS back
    FROM winners
), last_row AS (
    SELECT * FROM numbered WHERE back = 1 AND NOT is_del
), run_break AS (
    -- the newest row (counting back from the last) that differs from the last row
    SELECT n.ProductID, min(n.back) AS first_diff
    FROM numbered n JOIN last_row l USING (ProductID)
    WHERE NOT (n.is_del IS NOT DISTINCT FROM l.is_del AND n.ProductName IS NOT DISTINCT FROM l.ProductName
        AND n.CategoryID IS NOT DISTINCT FROM l.CategoryID AND n.DepartmentID IS NOT DISTINCT FROM l.DepartmentID
        AND n.Description IS NOT DISTINCT FROM l.Description AND n.UnitOfMeasure IS NOT DISTINCT FROM l.UnitOfMeasure)
    GROUP BY n.ProductID
), run_start AS (
    SELECT n.ProductID, min(n.StartDate) AS start_at
    FROM numbered n JOIN last_row l USING (ProductID) LEFT JOIN run_break b USING (ProductID)
    WHERE b.first_diff IS NULL OR n.back < b.first_diff
    GROUP BY n.ProductID
)
SELECT l.ProductID, l.ProductName, l.CategoryID, l.DepartmentID, l.Description, l.UnitOfMeasure,
       r.start_at AS __START_AT
FROM last_row l JOIN run_start r USING (ProductID)
