-- Changes of supplier between back-to-back cost versions of a product.
WITH history AS (
    WITH src AS (
        SELECT *, coalesce(lower(IsActive) = 'false', false) AS is_del
        FROM supplier_cost_changes
        WHERE ProductID IS NOT NULL AND UpdatedOn IS NOT NULL
    ), winners AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY ProductID, UpdatedOn
                                         ORDER BY ingested_at DESC, source_file DESC, sheet_name DESC) AS rn
            FROM src) WHERE rn = 1
    ), marked AS (
        SELECT *, lag(UpdatedOn) OVER k AS p_seq, lag(is_del) OVER k AS p_del,
               lag(SupplierID) OVER k AS p_sup, lag(SupplierPrice) OVER k AS p_price
        FROM winners WINDOW k AS (PARTITION BY ProductID ORDER BY UpdatedOn)
    ), kept AS (
        SELECT * FROM marked
        WHERE p_seq IS NULL OR NOT (is_del IS NOT DISTINCT FROM p_del AND SupplierID IS NOT DISTINCT FROM p_sup
            AND SupplierPrice IS NOT DISTINCT FROM p_price)
    ), versions AS (
        SELECT *, lead(UpdatedOn) OVER (PARTITION BY ProductID ORDER BY UpdatedOn) AS end_at FROM kept
    )
    SELECT ProductID, SupplierID, SupplierPrice, CAST(UpdatedOn AS TIMESTAMP) AS __START_AT,
           CAST(end_at AS TIMESTAMP) AS __END_AT
    FROM versions
    WHERE NOT is_del
), ordered AS (
    SELECT *, lag(SupplierID) OVER k AS old_supplier, lag(SupplierPrice) OVER k AS old_price,
           lag(__END_AT) OVER k AS prev_end
    FROM history WINDOW k AS (PARTITION BY ProductID ORDER BY __START_AT)
)
SELECT ProductID, __START_AT AS switched_at, old_supplier, SupplierID AS new_supplier, old_price,
       SupplierPrice AS new_price
FROM ordered
WHERE prev_end = __START_AT AND old_supplier IS DISTINCT FROM SupplierID
