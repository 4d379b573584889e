-- Each order's summary block against its own lines.
SELECT OrderID, source_file AS SourceFileName,
       CAST(len(LineItems) AS INTEGER) AS line_count,
       OrderSummary.TotalLineItems AS summary_lines,
       coalesce(list_reduce(list_prepend(0.0, list_transform(LineItems, lambda x: coalesce(x.TotalCost, 0.0))),
                            lambda acc, v: acc + v), 0.0) AS line_value,
       OrderSummary.TotalOrderValue AS summary_value,
       coalesce(len(LineItems) = OrderSummary.TotalLineItems
                AND abs(coalesce(list_reduce(list_prepend(0.0, list_transform(LineItems, lambda x: coalesce(x.TotalCost, 0.0))),
                                             lambda acc, v: acc + v), 0.0) - OrderSummary.TotalOrderValue) <= 0.01,
                false) AS consistent
FROM replenishment_orders
WHERE LineItems IS NOT NULL
