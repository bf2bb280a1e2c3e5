-- The columns of the rate key.
book_id, lob, payer_type, bt_cat, mr_line_com_bt, bench_year
