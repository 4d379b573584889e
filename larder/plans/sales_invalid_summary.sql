-- Reject counts per date category, type and reason, from the sales quarantine rows.
SELECT TransactionDateCategory,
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
) AS quarantine
GROUP BY TransactionDateCategory, InvalidationType, Reason
