-- Trips of routes named 60 or 71.
SELECT * FROM trips WHERE route_id IN (SELECT route_id FROM routes WHERE route_short_name IN ('60', '71'))
