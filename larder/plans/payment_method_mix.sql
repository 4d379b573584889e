-- Share of distinct transactions by normalised payment method per store and strict sale date.
WITH dated AS (
    SELECT TransactionID, StoreID,
           CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN CAST(try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') AS DATE) END AS TransactionDate,
           coalesce(upper(trim(PaymentMethod, ' ')), 'UNKNOWN') AS method
    FROM pos_transactions
), txns AS (
    SELECT DISTINCT TransactionID, StoreID, TransactionDate, method
    FROM dated
    WHERE TransactionID IS NOT NULL AND StoreID IS NOT NULL AND TransactionDate IS NOT NULL
), counts AS (
    SELECT TransactionDate, StoreID, method, count(*) AS transactions
    FROM txns GROUP BY TransactionDate, StoreID, method
)
SELECT TransactionDate, StoreID, method, CAST(transactions AS BIGINT) AS transactions,
       transactions / sum(transactions) OVER (PARTITION BY TransactionDate, StoreID) AS share
FROM counts
