{include:_features_tradicional}
SELECT * FROM feat WHERE frecuencia_pedidos_3m > 0
