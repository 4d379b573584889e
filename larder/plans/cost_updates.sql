-- Staged supplier-cost changes with a boolean delete flag from IsActive.
SELECT ProductID, SupplierID, SupplierPrice, CAST(UpdatedOn AS TIMESTAMP) AS UpdatedOn, IsActive, source_file,
       sheet_name, load_date, CAST(ingested_at AS TIMESTAMP) AS ingested_at,
       coalesce(lower(IsActive) = 'false', false) AS DeleteFlag
FROM supplier_cost_changes
