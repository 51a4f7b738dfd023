SELECT upload_id, record_no - 1 AS line_no,
       nullif(fields[1], '') AS col_a, nullif(fields[2], '') AS col_b, nullif(fields[3], '') AS col_c,
       nullif(fields[4], '') AS col_d, nullif(fields[5], '') AS col_e, nullif(fields[6], '') AS col_f,
       nullif(fields[7], '') AS col_g, nullif(fields[8], '') AS col_h, nullif(fields[9], '') AS col_i,
       nullif(fields[10], '') AS col_j, nullif(fields[11], '') AS col_k, nullif(fields[12], '') AS col_l,
       nullif(fields[13], '') AS col_m, nullif(fields[14], '') AS col_n, nullif(fields[15], '') AS col_o
FROM upload_fields
WHERE record_no > 0 AND upload_id IN (
    SELECT upload_id
    FROM upload_fields
    GROUP BY upload_id
    HAVING max(len(fields)) = 15 AND arg_min(len(fields), record_no) = 15
)
