-- Active-sheet language columns with locale and replaced flag.
WITH ac AS (SELECT * FROM sheet_cells WHERE is_active),
slc AS (
    SELECT h.workbook, h.col_no, h.value AS heading, lm.locale,
           EXISTS (SELECT 1 FROM ac x WHERE x.workbook = h.workbook AND x.row_no = 1 AND x.col_no > h.col_no
                   AND x.value = h.value) AS replaced
    FROM ac h LEFT JOIN locale_map lm ON lm.language = h.value
    WHERE h.row_no = 1 AND h.col_no >= 2 AND h.value IS NOT NULL
)
SELECT * FROM slc
