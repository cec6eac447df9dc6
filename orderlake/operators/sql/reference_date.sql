SELECT ref_date, window_start FROM ref
