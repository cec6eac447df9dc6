{include:_features_tradicional}
, b AS (SELECT * FROM feat WHERE recencia_dias IS NOT NULL),
n AS (SELECT count(*) AS n FROM b),
s AS (
  SELECT customer_id,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY recencia_dias DESC, customer_id) - 1) / n.n) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY frecuencia_pedidos_3m, customer_id) - 1) / n.n) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY ventas_total_3m, customer_id) - 1) / n.n) AS INTEGER) AS m_score
  FROM b, n
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
