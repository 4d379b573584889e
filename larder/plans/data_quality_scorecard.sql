-- Valid, invalid and success rate per feed and date category, for all three feeds.
WITH counted AS (
    SELECT 'sales' AS feed,
           coalesce(nullif(coalesce(strftime(TransactionDate, '%Y-%m-%d'),
                    regexp_extract(SourceFileName, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1)), ''), 'UNKNOWN') AS cat,
           1 AS v, 0 AS i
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
        ),
        src AS (
            SELECT *, row_number() OVER () AS rid,
                   CASE WHEN ProductDetailsJson IS NOT NULL AND json_valid(ProductDetailsJson)
                        THEN json_type(ProductDetailsJson) END AS jt,
                   CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                             AND try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                        THEN CAST(substr(TransactionDateTime, 1, 10) AS DATE) END AS TransactionDate,
                   regexp_extract(source_file, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text
            FROM pos_transactions
        ), arr AS (
            SELECT *,
                   CASE WHEN jt = 'ARRAY' THEN json_extract(ProductDetailsJson, '$[*]')
                        WHEN jt = 'OBJECT' THEN [CAST(ProductDetailsJson AS JSON)] END AS elems
            FROM src
        ), parsed AS (
            SELECT * FROM arr
            WHERE elems IS NOT NULL AND len(list_filter(elems, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
        ), exploded AS (
            SELECT *, unnest(elems) AS e FROM parsed
        ), fields AS (
            SELECT *,
                   CASE WHEN json_type(e, '$.ProductID') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                        THEN json_extract_string(e, '$.ProductID') END AS pid,
                   CASE WHEN json_type(e, '$.Quantity') IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(json_extract_string(e, '$.Quantity') AS INTEGER) END AS qty,
                   CASE WHEN json_type(e, '$.UnitPrice') IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(json_extract_string(e, '$.UnitPrice') AS INTEGER) END AS price
            FROM exploded
        ),
        silver AS (
            SELECT f.TransactionID, f.TransactionDateTime, f.TransactionDate, f.StoreID, f.pid AS ProductID,
                   p.ProductName, p.CategoryID, p.DepartmentID, p.Description, p.UnitOfMeasure,
                   f.qty AS Quantity, f.price AS UnitPrice, CAST(f.qty AS BIGINT) * CAST(f.price AS BIGINT) AS TotalAmount,
                   f.PaymentMethod, CAST(f.file_arrived_at AS TIMESTAMP) AS LoadTimestamp, f.source_file AS SourceFileName,
                   try_cast(nullif(f.folder_text, '') AS DATE) AS ProcessingDate
            FROM fields f JOIN products p ON f.pid = p.ProductID
            WHERE f.TransactionID IS NOT NULL AND f.TransactionDateTime IS NOT NULL AND f.TransactionDate IS NOT NULL
              AND f.StoreID IS NOT NULL AND f.qty > 0 AND f.price > 0
        )
        SELECT * FROM silver
    ) AS sales_valid
    UNION ALL
    SELECT 'sales',
           coalesce(nullif(coalesce(strftime(TransactionDate, '%Y-%m-%d'),
                    regexp_extract(SourceFileName, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1)), ''), 'UNKNOWN'),
           0, 1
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
        ),
        src AS (
            SELECT *, row_number() OVER () AS rid,
                   CASE WHEN ProductDetailsJson IS NOT NULL AND json_valid(ProductDetailsJson)
                        THEN json_type(ProductDetailsJson) END AS jt,
                   CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                             AND try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                        THEN CAST(substr(TransactionDateTime, 1, 10) AS DATE) END AS TransactionDate,
                   regexp_extract(source_file, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text
            FROM pos_transactions
        ), arr AS (
            SELECT *,
                   CASE WHEN jt = 'ARRAY' THEN json_extract(ProductDetailsJson, '$[*]')
                        WHEN jt = 'OBJECT' THEN [CAST(ProductDetailsJson AS JSON)] END AS elems
            FROM src
        ), parsed AS (
            SELECT * FROM arr
            WHERE elems IS NOT NULL AND len(list_filter(elems, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
        ), exploded AS (
            SELECT *, unnest(elems) AS e FROM parsed
        ), fields AS (
            SELECT *,
                   CASE WHEN json_type(e, '$.ProductID') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                        THEN json_extract_string(e, '$.ProductID') END AS pid,
                   CASE WHEN json_type(e, '$.Quantity') IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(json_extract_string(e, '$.Quantity') AS INTEGER) END AS qty,
                   CASE WHEN json_type(e, '$.UnitPrice') IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(json_extract_string(e, '$.UnitPrice') AS INTEGER) END AS price
            FROM exploded
        ),
        lines AS (
            SELECT f.*, p.ProductID IS NOT NULL AS known FROM fields f LEFT JOIN products p ON f.pid = p.ProductID
        ), rules AS (
            SELECT TransactionID, TransactionDateTime, TransactionDate, StoreID, PaymentMethod,
                   CAST(NULL AS VARCHAR) AS ProductID, CAST(NULL AS INTEGER) AS Quantity, CAST(NULL AS INTEGER) AS UnitPrice,
                   'JSON parse failed' AS Reason, 'JSON_PARSE_ERROR' AS InvalidationType, true AS dated,
                   file_arrived_at, source_file, folder_text
            FROM src WHERE rid NOT IN (SELECT rid FROM parsed)
            UNION ALL
            SELECT TransactionID, TransactionDateTime, TransactionDate, StoreID, PaymentMethod, pid, qty, price,
                   'Product not found', 'PRODUCT_NOT_FOUND', true, file_arrived_at, source_file, folder_text
            FROM lines WHERE NOT known
            UNION ALL
            SELECT TransactionID, TransactionDateTime, TransactionDate, StoreID, PaymentMethod, pid, qty, price,
                   concat_ws('; ', CASE WHEN pid IS NULL OR pid = '' THEN 'ProductID null' END,
                                   CASE WHEN qty IS NULL THEN 'Quantity null' END,
                                   CASE WHEN qty <= 0 THEN 'Quantity <=0' END,
                                   CASE WHEN price IS NULL THEN 'UnitPrice null' END,
                                   CASE WHEN price <= 0 THEN 'UnitPrice <=0' END),
                   'QUALITY_VIOLATION', false, file_arrived_at, source_file, folder_text
            FROM lines WHERE pid IS NULL OR pid = '' OR qty IS NULL OR qty <= 0 OR price IS NULL OR price <= 0
            UNION ALL
            SELECT TransactionID, TransactionDateTime, TransactionDate, StoreID, PaymentMethod, NULL, NULL, NULL,
                   concat_ws('; ', CASE WHEN TransactionID IS NULL THEN 'TransactionID null' END,
                                   CASE WHEN TransactionDateTime IS NULL THEN 'DateTime null' END,
                                   CASE WHEN StoreID IS NULL THEN 'StoreID is null' END,
                                   CASE WHEN PaymentMethod IS NULL THEN 'PaymentMethod is null' END),
                   'MISSING_COLUMNS', true, file_arrived_at, source_file, folder_text
            FROM src WHERE TransactionID IS NULL OR TransactionDateTime IS NULL OR StoreID IS NULL OR PaymentMethod IS NULL
        )
        SELECT TransactionID, TransactionDateTime, TransactionDate, StoreID, PaymentMethod, ProductID, Quantity, UnitPrice,
               Reason, InvalidationType,
               CASE WHEN dated THEN coalesce(strftime(TransactionDate, '%Y-%m-%d'), folder_text) END AS TransactionDateCategory,
               CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp, source_file AS SourceFileName,
               try_cast(nullif(folder_text, '') AS DATE) AS ProcessingDate
        FROM rules
    ) AS sales_invalid
    UNION ALL
    SELECT 'deliveries',
           coalesce(nullif(coalesce(ShipmentDate,
                    regexp_extract(SourceFileName, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1)), ''), 'UNKNOWN'),
           1, 0
    FROM (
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
    ) AS deliveries_valid
    UNION ALL
    SELECT 'deliveries',
           coalesce(nullif(coalesce(ShipmentDateCategory,
                    regexp_extract(SourceFileName, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1)), ''), 'UNKNOWN'),
           0, 1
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
    ) AS deliveries_invalid
    UNION ALL
    SELECT 'orders', coalesce(strftime(OrderDate, '%Y-%m-%d'), 'UNKNOWN'), 1, 0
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
        limits AS (
            SELECT ProductID, StoreID, min(ThresholdQuantity) AS ThresholdQuantity
            FROM safety_thresholds
            WHERE ProductID IS NOT NULL AND StoreID IS NOT NULL AND ThresholdQuantity IS NOT NULL
            GROUP BY ProductID, StoreID HAVING count(*) = 1
        ), orders_src AS (
            SELECT *, row_number() OVER () AS oid,
                   regexp_extract(source_file, '/supplier_orders/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text
            FROM replenishment_orders
        ), items AS (
            SELECT o.OrderID, o.GeneratedDateTime, o.OrderDate, o.file_arrived_at, o.source_file, o.folder_text,
                   unnest(o.LineItems) AS li
            FROM orders_src o
        ), lines AS (
            SELECT i.OrderID, i.GeneratedDateTime, i.OrderDate, i.file_arrived_at, i.source_file, i.folder_text,
                   li.ProductID, li.ProductName AS file_name, li.SupplierID, li.StoreID, li.RecommendedQuantity,
                   li.UnitCost, li.TotalCost, li.ExpectedDeliveryDate, li.Priority,
                   p.ProductID IS NOT NULL AS known, p.ProductName AS master_name, p.UnitOfMeasure AS master_uom,
                   c.SupplierID AS c_supplier, c.SupplierPrice AS c_price, t.ThresholdQuantity AS lim
            FROM items i
            LEFT JOIN products p ON li.ProductID = p.ProductID
            LEFT JOIN costs c ON li.ProductID = c.ProductID
            LEFT JOIN limits t ON li.ProductID = t.ProductID AND li.StoreID = t.StoreID
        ), flagged AS (
            SELECT *,
                   coalesce(OrderID IS NOT NULL AND StoreID IS NOT NULL AND ProductID IS NOT NULL AND SupplierID IS NOT NULL
                            AND RecommendedQuantity IS NOT NULL AND ProductID <> '-' AND SupplierID <> '-', false) AS complete,
                   coalesce(c_supplier = SupplierID, false) AS supplier_ok
            FROM lines
        ), marked AS (
            SELECT *, complete AND RecommendedQuantity > 0 AS positive,
                   complete AND RecommendedQuantity > 0 AND coalesce(ExpectedDeliveryDate >= OrderDate, false) AS timely,
                   supplier_ok AND coalesce(abs(UnitCost - c_price) <= 0.01, false) AS in_tolerance
            FROM flagged
        )
        SELECT OrderID, OrderDate, ExpectedDeliveryDate, SupplierID, StoreID, ProductID,
               coalesce(master_name, file_name) AS ProductName, master_uom AS UnitOfMeasure, RecommendedQuantity,
               CAST(round(CAST(CAST(UnitCost AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS UnitCost,
               CAST(round(CAST(CAST(TotalCost AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS TotalCost,
               Priority, CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp,
               try_cast(nullif(folder_text, '') AS DATE) AS ProcessingDate
        FROM marked
        WHERE timely AND UnitCost > 0 AND known AND in_tolerance AND (lim IS NULL OR RecommendedQuantity <= lim * 3)
    ) AS orders_valid
    UNION ALL
    SELECT 'orders', OrderDateCategory, 0, 1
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
        limits AS (
            SELECT ProductID, StoreID, min(ThresholdQuantity) AS ThresholdQuantity
            FROM safety_thresholds
            WHERE ProductID IS NOT NULL AND StoreID IS NOT NULL AND ThresholdQuantity IS NOT NULL
            GROUP BY ProductID, StoreID HAVING count(*) = 1
        ), orders_src AS (
            SELECT *, row_number() OVER () AS oid,
                   regexp_extract(source_file, '/supplier_orders/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text
            FROM replenishment_orders
        ), items AS (
            SELECT o.OrderID, o.GeneratedDateTime, o.OrderDate, o.file_arrived_at, o.source_file, o.folder_text,
                   unnest(o.LineItems) AS li
            FROM orders_src o
        ), lines AS (
            SELECT i.OrderID, i.GeneratedDateTime, i.OrderDate, i.file_arrived_at, i.source_file, i.folder_text,
                   li.ProductID, li.ProductName AS file_name, li.SupplierID, li.StoreID, li.RecommendedQuantity,
                   li.UnitCost, li.TotalCost, li.ExpectedDeliveryDate, li.Priority,
                   p.ProductID IS NOT NULL AS known, p.ProductName AS master_name, p.UnitOfMeasure AS master_uom,
                   c.SupplierID AS c_supplier, c.SupplierPrice AS c_price, t.ThresholdQuantity AS lim
            FROM items i
            LEFT JOIN products p ON li.ProductID = p.ProductID
            LEFT JOIN costs c ON li.ProductID = c.ProductID
            LEFT JOIN limits t ON li.ProductID = t.ProductID AND li.StoreID = t.StoreID
        ), flagged AS (
            SELECT *,
                   coalesce(OrderID IS NOT NULL AND StoreID IS NOT NULL AND ProductID IS NOT NULL AND SupplierID IS NOT NULL
                            AND RecommendedQuantity IS NOT NULL AND ProductID <> '-' AND SupplierID <> '-', false) AS complete,
                   coalesce(c_supplier = SupplierID, false) AS supplier_ok
            FROM lines
        ), marked AS (
            SELECT *, complete AND RecommendedQuantity > 0 AS positive,
                   complete AND RecommendedQuantity > 0 AND coalesce(ExpectedDeliveryDate >= OrderDate, false) AS timely,
                   supplier_ok AND coalesce(abs(UnitCost - c_price) <= 0.01, false) AS in_tolerance
            FROM flagged
        ),
        rules AS (
            SELECT OrderID, OrderDate, GeneratedDateTime, NULL AS StoreID, NULL AS ProductID, NULL AS SupplierID,
                   CAST(NULL AS INTEGER) AS RecommendedQuantity, CAST(NULL AS DOUBLE) AS UnitCost,
                   CAST(NULL AS DATE) AS ExpectedDeliveryDate, 'LineItems array null/empty' AS Reason,
                   'MISSING_ITEMS' AS InvalidationType, file_arrived_at, source_file, folder_text
            FROM orders_src WHERE LineItems IS NULL
            UNION ALL
            SELECT OrderID, OrderDate, GeneratedDateTime, StoreID, ProductID, SupplierID, RecommendedQuantity, UnitCost,
                   ExpectedDeliveryDate, r.reason, r.kind, file_arrived_at, source_file, folder_text
            FROM marked, (SELECT * FROM (VALUES
                ('Missing required fields', 'MISSING_COLUMNS'),
                ('RecommendedQuantity <= 0', 'INVALID_QUANTITY'),
                ('ExpectedDeliveryDate in past', 'PAST_DELIVERY_DATE'),
                ('ProductID not in master', 'PRODUCT_NOT_FOUND'),
                ('SupplierID/ProductID combination not found', 'SUPPLIER_NOT_FOUND'),
                ('UnitCost deviates >0.01 from supplier price', 'PRICE_MISMATCH'),
                ('UnitCost negative', 'NEGATIVE_UNIT_PRICE'),
                ('RecommendedQuantity exceeds 3x safety threshold', 'EXCEEDS_THRESHOLD')) AS v(reason, kind)) r
            WHERE CASE r.kind
                WHEN 'MISSING_COLUMNS' THEN NOT complete
                WHEN 'INVALID_QUANTITY' THEN complete AND RecommendedQuantity <= 0
                WHEN 'PAST_DELIVERY_DATE' THEN positive AND ExpectedDeliveryDate < OrderDate
                WHEN 'PRODUCT_NOT_FOUND' THEN timely AND NOT known
                WHEN 'SUPPLIER_NOT_FOUND' THEN timely AND known AND NOT supplier_ok
                WHEN 'PRICE_MISMATCH' THEN timely AND known AND supplier_ok AND abs(UnitCost - c_price) > 0.01
                WHEN 'NEGATIVE_UNIT_PRICE' THEN timely AND known AND UnitCost < 0
                WHEN 'EXCEEDS_THRESHOLD' THEN timely AND known AND in_tolerance AND UnitCost >= 0 AND lim IS NOT NULL
                                              AND RecommendedQuantity > lim * 3
            END
        )
        SELECT OrderID, OrderDate, CAST(GeneratedDateTime AS TIMESTAMP) AS GeneratedDateTime, StoreID, ProductID,
               SupplierID, RecommendedQuantity, UnitCost, ExpectedDeliveryDate, Reason, InvalidationType,
               coalesce(strftime(OrderDate, '%Y-%m-%d'), folder_text) AS OrderDateCategory,
               CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp, source_file AS SourceFileName,
               try_cast(nullif(folder_text, '') AS DATE) AS ProcessingDate
        FROM rules
    ) AS orders_invalid
), grouped AS (
    SELECT feed, cat, CAST(sum(v) AS BIGINT) AS valid, CAST(sum(i) AS BIGINT) AS invalid
    FROM counted GROUP BY feed, cat
)
SELECT feed, cat AS date_category, valid AS ValidRecords, invalid AS InvalidRecords,
       valid + invalid AS TotalRecords, CASE WHEN valid + invalid = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(valid / (valid + invalid) * 100.0 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS SuccessRate,
       CASE WHEN valid + invalid = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(valid / (valid + invalid) * 100.0 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END < 95.0 AS below_target
FROM grouped
