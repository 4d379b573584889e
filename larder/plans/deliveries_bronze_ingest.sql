-- Every landed delivery row with audit columns; dates stay text.
SELECT ReceiptID, ShipmentDate, StoreID, SupplierID, ProductID, ProductName, QuantityShipped, UnitOfMeasure,
       UnitCost, TotalCost, ExpiryDate, Remarks,
       CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp, source_file AS SourceFileName,
       try_cast(nullif(regexp_extract(source_file, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)
           AS ProcessingDate
FROM delivery_receipts
