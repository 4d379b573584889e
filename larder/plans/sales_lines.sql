-- One row per basket line: text that is a JSON array of objects (or a single object), fields taken by
-- exact name, a field of another JSON type NULL on its own; amounts in 64 bits.
WITH src AS (
    SELECT *,
           CASE WHEN ProductDetailsJson IS NOT NULL AND json_valid(ProductDetailsJson)
                THEN json_type(ProductDetailsJson) END AS jt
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
)
SELECT TransactionID, TransactionDateTime, StoreID, PaymentMethod,
       CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(substr(TransactionDateTime, 1, 10) AS DATE) END AS TransactionDate,
       pid AS ProductID, qty AS Quantity, price AS UnitPrice,
       CAST(qty AS BIGINT) * CAST(price AS BIGINT) AS TotalAmount,
       source_file AS SourceFileName
FROM fields
