-- Languages of each workbook's first translated source text.
WITH te AS (
    SELECT d.workbook, d.sheet_index, d.row_no, d.col_no, s.value AS source, h.value AS language, d.value AS translation
    FROM sheet_cells d
    JOIN sheet_cells s ON s.workbook = d.workbook AND s.sheet_index = d.sheet_index AND s.row_no = d.row_no
         AND s.col_no = 2 AND s.value IS NOT NULL AND s.value <> ''
    JOIN sheet_cells h ON h.workbook = d.workbook AND h.sheet_index = d.sheet_index AND h.col_no = d.col_no
         AND h.row_no = 1 AND h.value IS NOT NULL
    WHERE d.row_no >= 2 AND d.col_no >= 3 AND d.value IS NOT NULL AND d.value <> ''
),
tm AS (
    SELECT workbook, source, language, translation FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook, source, language
                                     ORDER BY sheet_index DESC, row_no DESC, col_no DESC) AS rn FROM te
    ) WHERE rn = 1
),
dl AS (
    SELECT DISTINCT tm.workbook, tm.language FROM tm
    JOIN (SELECT workbook, source FROM (
              SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY sheet_index, row_no, col_no) AS rn FROM te
          ) WHERE rn = 1) f ON f.workbook = tm.workbook AND f.source = tm.source
)
SELECT * FROM dl
