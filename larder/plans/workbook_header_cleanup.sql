-- Every raw spreadsheet header with its cleaned name and the number of sheets using it.
WITH headers AS (
    SELECT DISTINCT source_file, sheet_name, unnest(cells).header AS raw_header FROM workbook_cells
)
SELECT raw_header, regexp_replace(replace(regexp_replace(raw_header, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), ' ', '_'), '[;{}()=\n\t]', '', 'g') AS clean_header,
       CAST(count(*) AS BIGINT) AS sheet_count
FROM headers GROUP BY raw_header
