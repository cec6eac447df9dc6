SELECT g.* FROM grain g, ref
WHERE g.canal = 'tradicional' AND g.order_date > ref.window_start AND g.order_date <= ref.ref_date
