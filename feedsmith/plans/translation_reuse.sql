-- Per source text: workbooks, languages and entries across all workbooks.
WITH te AS (
    SELECT d.workbook, d.sheet_index, d.row_no, d.col_no, s.value AS source, h.value AS language, d.value AS translation
    FROM sheet_cells d
    JOIN sheet_cells s ON s.workbook = d.workbook AND s.sheet_index = d.sheet_index AND s.row_no = d.row_no
         AND s.col_no = 2 AND s.value IS NOT NULL AND s.value <> ''
    JOIN sheet_cells h ON h.workbook = d.workbook AND h.sheet_index = d.sheet_index AND h.col_no = d.col_no
         AND h.row_no = 1 AND h.value IS NOT NULL
    WHERE d.row_no >= 2 AND d.col_no >= 3 AND d.value IS NOT NULL AND d.value <> ''
)
SELECT source, count(DISTINCT workbook) AS workbooks, count(DISTINCT language) AS languages, count(*) AS entries
FROM te GROUP BY source
