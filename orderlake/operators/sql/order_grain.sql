SELECT * FROM grain
