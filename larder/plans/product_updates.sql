-- Staged product changes with the delete flag as a boolean.
SELECT ProductID, ProductName, CategoryID, DepartmentID, Description, UnitOfMeasure, StartDate,
       coalesce(lower(DeleteFlag) = 'true', false) AS DeleteFlag,
       source_file, sheet_name, load_date, CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM product_changes
