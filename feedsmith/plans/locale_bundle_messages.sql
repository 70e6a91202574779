-- Messages of each locale bundle: non-blank source and translation.
WITH ac AS (SELECT * FROM sheet_cells WHERE is_active),
ar AS (
    SELECT r.workbook, r.row_no,
           (SELECT value FROM ac WHERE ac.workbook = r.workbook AND ac.row_no = r.row_no AND ac.col_no = 1) AS message_id,
           (SELECT value FROM ac WHERE ac.workbook = r.workbook AND ac.row_no = r.row_no AND ac.col_no = 2) AS source
    FROM (SELECT workbook, unnest(generate_series(2, max(row_no))) AS row_no FROM ac GROUP BY workbook) r
),
slc AS (
    SELECT h.workbook, h.col_no, h.value AS heading, lm.locale,
           EXISTS (SELECT 1 FROM ac x WHERE x.workbook = h.workbook AND x.row_no = 1 AND x.col_no > h.col_no
                   AND x.value = h.value) AS replaced
    FROM ac h LEFT JOIN locale_map lm ON lm.language = h.value
    WHERE h.row_no = 1 AND h.col_no >= 2 AND h.value IS NOT NULL
),
lbm AS (
    SELECT ar.workbook, slc.locale, ar.row_no, ar.message_id, ar.source, v.value AS translation
    FROM slc
    JOIN ar ON ar.workbook = slc.workbook
    JOIN ac v ON v.workbook = ar.workbook AND v.row_no = ar.row_no AND v.col_no = slc.col_no
    WHERE NOT slc.replaced
      AND slc.workbook NOT IN (SELECT workbook FROM slc WHERE locale IS NULL)
      AND ar.source IS NOT NULL AND ar.source <> '' AND v.value IS NOT NULL AND v.value <> ''
)
SELECT * FROM lbm
