-- Staged supplier-cost change rows, one per product per intake batch.
WITH rows AS (
    SELECT list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'ProductID')[1].value AS ProductID,
           list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'SupplierID')[1].value AS SupplierID,
           try_cast(trim(list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'SupplierPrice')[1].value) AS DOUBLE) AS SupplierPrice,
           CASE WHEN regexp_full_match(list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'UpdatedOn')[1].value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'UpdatedOn')[1].value, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS UpdatedOn,
           list_filter(cells, lambda c: regexp_replace(replace(regexp_replace(c.header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') = 'IsActive')[1].value AS IsActive,
           source_file, sheet_name, row_number,
           CAST(file_arrived_at AS DATE) AS load_date, CAST(file_arrived_at AS TIMESTAMP) AS ingested_at
    FROM workbook_cells
    WHERE contains(source_file, '/supplier_costprice_history_excel/') AND NOT contains(source_file, 'checkpoints')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ingested_at, ProductID
                                 ORDER BY UpdatedOn DESC NULLS LAST, source_file DESC, sheet_name DESC,
                                          row_number DESC) AS rnk
    FROM rows
)
SELECT ProductID, SupplierID, SupplierPrice, UpdatedOn, IsActive, source_file, sheet_name, load_date, ingested_at
FROM ranked WHERE rnk = 1
