-- Sound, dated deliveries against the cost in force at the end of the shipment day and the open cost.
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
), deliveries AS (
    SELECT ReceiptID, ProductID, SupplierID, UnitCost,
           CASE WHEN regexp_full_match(ShipmentDate, '\d{4}-\d{2}-\d{2}') THEN try_cast(ShipmentDate AS DATE) END AS day
    FROM delivery_receipts
    WHERE ReceiptID IS NOT NULL AND StoreID IS NOT NULL AND ProductID IS NOT NULL AND QuantityShipped IS NOT NULL
      AND UnitCost IS NOT NULL AND QuantityShipped > 0 AND UnitCost >= 0
), dated AS (
    SELECT *, CAST(day + 1 AS TIMESTAMP) AS day_end FROM deliveries WHERE day IS NOT NULL
)
SELECT d.ReceiptID, d.ProductID, d.SupplierID, d.day AS ShipmentDate, d.UnitCost,
       t.SupplierID AS supplier_then, t.SupplierPrice AS price_then, n.SupplierPrice AS price_now,
       coalesce(t.SupplierID = d.SupplierID AND abs(d.UnitCost - t.SupplierPrice) <= 0.01, false) AS ok_then,
       coalesce(n.SupplierID = d.SupplierID AND abs(d.UnitCost - n.SupplierPrice) <= 0.01, false) AS ok_now
FROM dated d
LEFT JOIN history t ON t.ProductID = d.ProductID AND t.__START_AT < d.day_end
                   AND (t.__END_AT IS NULL OR t.__END_AT > d.day_end)
LEFT JOIN history n ON n.ProductID = d.ProductID AND n.__END_AT IS NULL
