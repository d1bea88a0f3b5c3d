-- Stop times of trips of routes named 60 or 71.
SELECT * FROM stop_times WHERE trip_id IN (
  SELECT trip_id FROM trips WHERE route_id IN (SELECT route_id FROM routes WHERE route_short_name IN ('60', '71')))
