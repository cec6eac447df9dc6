{include:_features_tradicional}
SELECT * FROM feat
