-- Every trip with its route's short name.
SELECT t.trip_id, t.route_id, r.route_short_name, t.service_id, t.direction_id
FROM trips t JOIN routes r ON r.route_id = t.route_id
