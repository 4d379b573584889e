-- Per landed file of the three feeds: rows, dated rows, rows dated before the folder date and lags.
WITH rows AS (
    SELECT 'sales' AS feed, source_file, file_arrived_at,
           regexp_extract(source_file, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1) AS folder_text,
           CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     AND try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN CAST(substr(TransactionDateTime, 1, 10) AS DATE) END AS bdate
    FROM pos_transactions
    UNION ALL
    SELECT 'deliveries', source_file, file_arrived_at,
           regexp_extract(source_file, '/inbound_deliveries/(\d{4}-\d{2}-\d{2})/', 1),
           CASE WHEN regexp_full_match(ShipmentDate, '\d{4}-\d{2}-\d{2}') THEN try_cast(ShipmentDate AS DATE) END
    FROM delivery_receipts
    UNION ALL
    SELECT 'orders', source_file, file_arrived_at,
           regexp_extract(source_file, '/supplier_orders/(\d{4}-\d{2}-\d{2})/', 1), OrderDate
    FROM replenishment_orders
), typed AS (
    SELECT *, try_cast(nullif(folder_text, '') AS DATE) AS folder_date FROM rows
)
SELECT feed, source_file, max(folder_date) AS folder_date, CAST(max(file_arrived_at) AS TIMESTAMP) AS arrived_at,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(bdate) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE bdate < folder_date) AS BIGINT) AS late_rows,
       CAST(max(folder_date - bdate) AS INTEGER) AS max_lag_days,
       min(bdate) AS min_date, max(bdate) AS max_date
FROM typed
GROUP BY feed, source_file
