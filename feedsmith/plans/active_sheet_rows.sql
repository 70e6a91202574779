-- Active sheet rows 2..last with column A as id and column B as source.
WITH ac AS (SELECT * FROM sheet_cells WHERE is_active),
ar AS (
    SELECT r.workbook, r.row_no,
           (SELECT value FROM ac WHERE ac.workbook = r.workbook AND ac.row_no = r.row_no AND ac.col_no = 1) AS message_id,
           (SELECT value FROM ac WHERE ac.workbook = r.workbook AND ac.row_no = r.row_no AND ac.col_no = 2) AS source
    FROM (SELECT workbook, unnest(generate_series(2, max(row_no))) AS row_no FROM ac GROUP BY workbook) r
)
SELECT * FROM ar
