{include:_features_tradicional}
SELECT customer_id, last_order_date, recencia_dias FROM feat WHERE frecuencia_pedidos_3m = 0
