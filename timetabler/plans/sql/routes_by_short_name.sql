-- Routes named 60 or 71.
SELECT * FROM routes WHERE route_short_name IN ('60', '71')
