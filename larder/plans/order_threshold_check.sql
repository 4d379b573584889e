-- Every order line with product and store against its single safety limit and the 3x cap.
WITH lines AS (
    SELECT o.OrderID, li.ProductID, li.StoreID, li.RecommendedQuantity
    FROM replenishment_orders o, unnest(o.LineItems) AS t(li)
    WHERE li.ProductID IS NOT NULL AND li.StoreID IS NOT NULL
), limits AS (
    SELECT ProductID, StoreID, min(ThresholdQuantity) AS ThresholdQuantity
    FROM safety_thresholds
    WHERE ProductID IS NOT NULL AND StoreID IS NOT NULL AND ThresholdQuantity IS NOT NULL
    GROUP BY ProductID, StoreID
    HAVING count(*) = 1
)
SELECT l.OrderID, l.ProductID, l.StoreID, l.RecommendedQuantity, t.ThresholdQuantity,
       t.ThresholdQuantity * 3 AS cap,
       CASE WHEN t.ThresholdQuantity IS NULL THEN true ELSE l.RecommendedQuantity <= t.ThresholdQuantity * 3 END
           AS within
FROM lines l LEFT JOIN limits t ON l.ProductID = t.ProductID AND l.StoreID = t.StoreID
