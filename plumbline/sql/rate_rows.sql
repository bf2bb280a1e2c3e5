-- The rate table $1 with trimmed key columns.
(SELECT * REPLACE (trim(lob, ' ') AS lob, trim(payer_type, ' ') AS payer_type, trim(bt_cat, ' ') AS bt_cat,
                   trim(mr_line_com_bt, ' ') AS mr_line_com_bt, trim(bench_year, ' ') AS bench_year)
 FROM $1)
