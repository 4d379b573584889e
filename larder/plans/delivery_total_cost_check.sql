-- Delivery lines whose stated total differs from quantity x unit cost by more than 0.01.
SELECT ReceiptID, ProductID, QuantityShipped, UnitCost, TotalCost,
       QuantityShipped * UnitCost AS expected_total,
       source_file AS SourceFileName
FROM delivery_receipts
WHERE QuantityShipped IS NOT NULL AND UnitCost IS NOT NULL AND TotalCost IS NOT NULL
  AND abs(QuantityShipped * UnitCost - TotalCost) > 0.01
