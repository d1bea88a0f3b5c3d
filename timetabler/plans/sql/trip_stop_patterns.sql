-- Distinct ordered stop patterns per route and direction.
WITH rows AS (SELECT DISTINCT * FROM stop_times),
pat AS (SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stops FROM rows GROUP BY trip_id),
tr AS (SELECT DISTINCT trip_id, route_id, direction_id FROM trips)
SELECT tr.route_id, tr.direction_id, pat.stops, count(DISTINCT pat.trip_id) AS trips
FROM pat JOIN tr ON tr.trip_id = pat.trip_id GROUP BY ALL
