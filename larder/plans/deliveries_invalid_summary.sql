-- Reject counts per date category, type and reason, from the deliveries quarantine rows.
SELECT ShipmentDateCategory,
       InvalidationType,
       Reason,
       CAST(count(*) AS BIGINT) AS InvalidCount,
       min(LoadTimestamp) AS FirstSeen,
       max(LoadTimestamp) AS LastSeen,
       CAST(count(DISTINCT SourceFileName) AS BIGINT) AS AffectedFiles
FROM (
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
    ),
    d AS (
        SELECT r.*,
               regexp_extract(r.source_file, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text,
               (r.ReceiptID IS NOT NULL AND r.ShipmentDate IS NOT NULL AND r.StoreID IS NOT NULL
                AND r.ProductID IS NOT NULL AND r.QuantityShipped IS NOT NULL AND r.UnitCost IS NOT NULL
                AND r.QuantityShipped > 0 AND r.UnitCost >= 0) AS sound,
               p.ProductID IS NOT NULL AS known,
               c.SupplierID AS c_supplier, c.SupplierPrice AS c_price
        FROM delivery_receipts r
        LEFT JOIN products p ON r.ProductID = p.ProductID
        LEFT JOIN costs c ON r.ProductID = c.ProductID
    ), tagged AS (
        SELECT *, concat_ws('; ',
                   CASE WHEN ReceiptID IS NULL THEN 'ReceiptID null' END,
                   CASE WHEN ShipmentDate IS NULL THEN 'ShipmentDate null' END,
                   CASE WHEN StoreID IS NULL THEN 'StoreID null' END,
                   CASE WHEN ProductID IS NULL THEN 'ProductID null' END,
                   CASE WHEN QuantityShipped IS NULL THEN 'QuantityShipped null' END,
                   CASE WHEN UnitCost IS NULL THEN 'UnitCost null' END) AS Reason, 'MISSING_COLUMNS' AS InvalidationType
        FROM d
        WHERE ReceiptID IS NULL OR ShipmentDate IS NULL OR StoreID IS NULL OR ProductID IS NULL
           OR QuantityShipped IS NULL OR UnitCost IS NULL
        UNION ALL
        SELECT *, 'Product not found', 'PRODUCT_NOT_FOUND' FROM d WHERE sound AND NOT known
        UNION ALL
        SELECT *, concat_ws('; ', CASE WHEN QuantityShipped <= 0 THEN 'QuantityShipped <=0' END,
                                  CASE WHEN UnitCost < 0 THEN 'UnitCost <0' END), 'QUALITY_VIOLATION'
        FROM d WHERE ProductID IS NOT NULL AND (QuantityShipped <= 0 OR UnitCost < 0)
        UNION ALL
        SELECT *, 'Supplier price mismatch: Expected ' || CAST(c_price AS VARCHAR) || ', Got ' || CAST(UnitCost AS VARCHAR),
               'SUPPLIER_PRICE_MISMATCH'
        FROM d WHERE sound AND c_supplier = SupplierID AND abs(UnitCost - c_price) > 0.01
    )
    SELECT ReceiptID, ShipmentDate, StoreID, SupplierID, ProductID, ProductName, QuantityShipped, UnitOfMeasure,
           UnitCost, TotalCost, ExpiryDate, Remarks, Reason, InvalidationType,
           CASE WHEN ShipmentDate IS NULL OR ShipmentDate IN ('', '-') THEN folder_text ELSE ShipmentDate END
               AS ShipmentDateCategory,
           CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp, source_file AS SourceFileName,
           try_cast(nullif(folder_text, '') AS DATE) AS ProcessingDate
    FROM tagged
) AS quarantine
GROUP BY ShipmentDateCategory, InvalidationType, Reason
