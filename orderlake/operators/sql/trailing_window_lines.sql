SELECT f.* FROM fact f, ref
WHERE f.canal = 'tradicional' AND f.line_id IS NOT NULL
  AND f.order_date > ref.window_start AND f.order_date <= ref.ref_date
