-- Trips of routes 60 and 71 whose service runs on Saturday.
SELECT * FROM trips
WHERE route_id IN (SELECT route_id FROM routes WHERE route_short_name IN ('60', '71'))
  AND service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
