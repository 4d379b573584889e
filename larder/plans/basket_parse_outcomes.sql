-- Parse outcome, line count and lines with a missing field for every till row.
WITH src AS (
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
bad AS (
    SELECT rid, count(*) AS bad_field_lines FROM fields
    WHERE e IS NULL OR json_type(e) = 'NULL' OR pid IS NULL OR qty IS NULL OR price IS NULL
    GROUP BY rid
)
SELECT s.TransactionID, s.source_file AS SourceFileName,
       CASE WHEN s.ProductDetailsJson IS NULL THEN 'null'
            WHEN p.rid IS NULL THEN 'unparsable'
            WHEN len(p.elems) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CAST(coalesce(len(p.elems), 0) AS INTEGER) AS line_count,
       CAST(coalesce(b.bad_field_lines, 0) AS INTEGER) AS bad_field_lines
FROM src s LEFT JOIN parsed p ON s.rid = p.rid LEFT JOIN bad b ON s.rid = b.rid
