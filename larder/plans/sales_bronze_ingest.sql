-- Every landed till row with its strict sale date and audit columns.
SELECT TransactionID, TransactionDateTime, StoreID, ProductDetailsJson, PaymentMethod,
       CASE WHEN regexp_full_match(TransactionDateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(TransactionDateTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(substr(TransactionDateTime, 1, 10) AS DATE) END AS TransactionDate,
       CAST(file_arrived_at AS TIMESTAMP) AS LoadTimestamp, source_file AS SourceFileName,
       try_cast(nullif(regexp_extract(source_file, '/daily_sales/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS ProcessingDate
FROM pos_transactions
