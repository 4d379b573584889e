-- Pass and fail counts of the delivery expectations over the validated rows.
WITH silver AS (
    -- with the master's product attributes.
    WITH p_src AS (
        SELECT *, coalesce(lower(DeleteFlag) = 'true', false) AS is_del
        FROM product_changes WHERE ProductID IS NOT NULL AND StartDate IS NOT NULL
    ), p_win AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductID, StartDate
                       ORDER BY ingested_at DESC, source_file DESC, sheet_name DESC) AS rn FROM p_src) WHERE rn = 1
    ), p_mark AS (
        SELECT *, lag(StartDate) OVER k AS p_seq, lag(is_del) OVER k AS p_del, lag(ProductName) OVER k AS p_name,
               lag(CategoryID) OVER k AS p_cat, lag(DepartmentID) OVER k AS p_dep,
               lag(Description) OVER k AS p_desc, lag(UnitOfMeasure) OVER k AS p_uom
        FROM p_win WINDOW k AS (PARTITION BY ProductID ORDER BY StartDate)
    ), p_kept AS (
        SELECT * FROM p_mark WHERE p_seq IS NULL OR NOT (is_del IS NOT DISTINCT FROM p_del
            AND ProductName IS NOT DISTINCT FROM p_name AND CategoryID IS NOT DISTINCT FROM p_cat
            AND DepartmentID IS NOT DISTINCT FROM p_dep AND Description IS NOT DISTINCT FROM p_desc
            AND UnitOfMeasure IS NOT DISTINCT FROM p_uom)
    ), products AS (
        SELECT * FROM (SELECT *, lead(StartDate) OVER (PARTITION BY ProductID ORDER BY StartDate) AS end_at
                       FROM p_kept) WHERE NOT is_del AND end_at IS NULL
    ), c_src AS (
        SELECT *, coalesce(lower(IsActive) = 'false', false) AS is_del
        FROM supplier_cost_changes WHERE ProductID IS NOT NULL AND UpdatedOn IS NOT NULL
    ), c_win AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductID, UpdatedOn
                       ORDER BY ingested_at DESC, source_file DESC, sheet_name DESC) AS rn FROM c_src) WHERE rn = 1
    ), c_mark AS (
        SELECT *, lag(UpdatedOn) OVER k AS p_seq, lag(is_del) OVER k AS p_del, lag(SupplierID) OVER k AS p_sup,
               lag(SupplierPrice) OVER k AS p_price
        FROM c_win WINDOW k AS (PARTITION BY ProductID ORDER BY UpdatedOn)
    ), c_kept AS (
        SELECT * FROM c_mark WHERE p_seq IS NULL OR NOT (is_del IS NOT DISTINCT FROM p_del
            AND SupplierID IS NOT DISTINCT FROM p_sup AND SupplierPrice IS NOT DISTINCT FROM p_price)
    ), costs AS (
        SELECT * FROM (SELECT *, lead(UpdatedOn) OVER (PARTITION BY ProductID ORDER BY UpdatedOn) AS end_at
                       FROM c_kept) WHERE NOT is_del AND end_at IS NULL
    )
    SELECT d.ReceiptID, d.ShipmentDate, d.StoreID, d.SupplierID, d.ProductID,
           p.ProductName, p.CategoryID, p.DepartmentID, p.Description, p.UnitOfMeasure,
           d.QuantityShipped, d.UnitCost, d.TotalCost, d.ExpiryDate,
           CAST(d.file_arrived_at AS TIMESTAMP) AS LoadTimestamp, d.source_file AS SourceFileName,
           try_cast(nullif(regexp_extract(d.source_file, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)
               AS ProcessingDate
    FROM delivery_receipts d
    JOIN products p ON d.ProductID = p.ProductID
    JOIN costs c ON d.ProductID = c.ProductID AND d.SupplierID = c.SupplierID
    WHERE d.ReceiptID IS NOT NULL AND d.ShipmentDate IS NOT NULL AND d.StoreID IS NOT NULL
      AND d.QuantityShipped IS NOT NULL AND d.UnitCost IS NOT NULL
      AND d.QuantityShipped > 0 AND d.UnitCost >= 0
      AND abs(d.UnitCost - c.SupplierPrice) <= 0.01
), checks AS (
    SELECT unnest([
        {'expectation': 'valid_receipt_id', 'ok': ReceiptID IS NOT NULL},
        {'expectation': 'valid_product', 'ok': ProductID IS NOT NULL},
        {'expectation': 'valid_store', 'ok': StoreID IS NOT NULL},
        {'expectation': 'valid_quantity', 'ok': coalesce(QuantityShipped > 0, false)},
        {'expectation': 'valid_cost', 'ok': coalesce(UnitCost >= 0, false)}
    ]) AS c
    FROM silver
)
SELECT c.expectation AS expectation, CAST(count(*) FILTER (WHERE c.ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT c.ok) AS BIGINT) AS failed
FROM checks GROUP BY c.expectation
