-- Calls and run time of every trip in stop times.
WITH s AS (SELECT trip_id, stop_sequence, min(CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END) AS dep, min(CASE WHEN regexp_matches(arrival_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(arrival_time, ':', 1) AS INT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INT) * 60 + CAST(split_part(arrival_time, ':', 3) AS INT) END) AS arr FROM stop_times GROUP BY ALL),
p AS (SELECT trip_id, count(*) AS calls, arg_min_null(dep, stop_sequence) AS first_dep, arg_max_null(arr, stop_sequence) AS last_arr
      FROM s GROUP BY trip_id),
r AS (SELECT trip_id, min(route_id) AS route_id FROM trips GROUP BY trip_id)
SELECT p.trip_id, r.route_id, p.calls, CAST(p.last_arr - p.first_dep AS INT) AS duration_s
FROM p LEFT JOIN r ON r.trip_id = p.trip_id
