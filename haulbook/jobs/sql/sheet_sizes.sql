-- The size of every sheet in both layouts, and whether all of its report's sheets fit a workbook.
SELECT source, report_id, sheet,
       list_position(['mpal_stop', 'mpal', 'mpal-perday', 'stops', 'del_rec'], sheet) AS sheet_no,
       count(*) AS n_rows, max(len(fields)) AS n_columns,
       if(sheet = 'del_rec', (n_rows - 1) * (n_columns - 1), 0) AS n_colored,
       bool_and(n_rows <= 1048576 AND n_columns <= 16384) OVER (PARTITION BY source, report_id) AS written
FROM sheet_records
GROUP BY source, report_id, sheet
