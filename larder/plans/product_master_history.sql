-- Type-2 product history: one winner per (product, start date), unchanged rows dropped,
-- versions end where the next kept row starts, delete rows only close versions.
WITH src AS (
    SELECT *, coalesce(lower(DeleteFlag) = 'true', false) AS is_del
    FROM product_changes
    WHERE ProductID IS NOT NULL AND StartDate IS NOT NULL
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ProductID, StartDate
                                     ORDER BY ingested_at DESC, source_file DESC, sheet_name DESC) AS rn
        FROM src) WHERE rn = 1
), marked AS (
    SELECT *,
           lag(StartDate) OVER k AS p_seq, lag(is_del) OVER k AS p_del, lag(ProductName) OVER k AS p_name,
           lag(CategoryID) OVER k AS p_cat, lag(DepartmentID) OVER k AS p_dep,
           lag(Description) OVER k AS p_desc, lag(UnitOfMeasure) OVER k AS p_uom
    FROM winners WINDOW k AS (PARTITION BY ProductID ORDER BY StartDate)
), kept AS (
    SELECT * FROM marked
    WHERE p_seq IS NULL OR NOT (is_del IS NOT DISTINCT FROM p_del AND ProductName IS NOT DISTINCT FROM p_name
        AND CategoryID IS NOT DISTINCT FROM p_cat AND DepartmentID IS NOT DISTINCT FROM p_dep
        AND Description IS NOT DISTINCT FROM p_desc AND UnitOfMeasure IS NOT DISTINCT FROM p_uom)
), versions AS (
    SELECT *, lead(StartDate) OVER (PARTITION BY ProductID ORDER BY StartDate) AS end_at FROM kept
)
SELECT ProductID, ProductName, CategoryID, DepartmentID, Description, UnitOfMeasure,
       StartDate AS __START_AT, end_at AS __END_AT
FROM versions
WHERE NOT is_del
