SELECT * FROM grain WHERE canal = 'tradicional'
