-- Each sound delivery against the product's open supplier cost.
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
), current_cost AS (
    SELECT ProductID, SupplierID, SupplierPrice FROM versions WHERE NOT is_del AND end_at IS NULL
), sound AS (
    SELECT * FROM delivery_receipts
    WHERE ReceiptID IS NOT NULL AND ShipmentDate IS NOT NULL AND StoreID IS NOT NULL AND ProductID IS NOT NULL
      AND QuantityShipped IS NOT NULL AND UnitCost IS NOT NULL AND QuantityShipped > 0 AND UnitCost >= 0
)
SELECT d.ReceiptID, d.ProductID, d.SupplierID, d.UnitCost,
       c.SupplierID AS current_supplier, c.SupplierPrice AS expected_price,
       CASE WHEN c.ProductID IS NULL THEN 'NO_CURRENT_COST'
            WHEN d.SupplierID IS NULL OR c.SupplierID IS NULL OR d.SupplierID <> c.SupplierID THEN 'OTHER_SUPPLIER'
            WHEN abs(d.UnitCost - c.SupplierPrice) > 0.01 THEN 'MISMATCH'
            ELSE 'MATCH' END AS status,
       d.source_file AS SourceFileName
FROM sound d LEFT JOIN current_cost c ON d.ProductID = c.ProductID
