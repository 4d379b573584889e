-- Product-store pairs with two or more complete safety-limit rows.
SELECT ProductID, StoreID,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ThresholdQuantity) AS BIGINT) AS distinct_limits,
       min(ThresholdQuantity) AS min_limit,
       max(ThresholdQuantity) AS max_limit
FROM safety_thresholds
WHERE ProductID IS NOT NULL AND StoreID IS NOT NULL AND ThresholdQuantity IS NOT NULL
GROUP BY ProductID, StoreID
HAVING count(*) >= 2
