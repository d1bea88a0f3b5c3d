-- Next five departures per route from stop code 20030 at or after 08:00:00 on Saturday.
WITH b AS (
  SELECT r.route_short_name, st.departure_time, st.stop_id, s.stop_name, min(t.direction_id) AS direction_id
  FROM stop_times st JOIN stops s ON s.stop_id = st.stop_id
  JOIN trips t ON t.trip_id = st.trip_id JOIN routes r ON r.route_id = t.route_id
  WHERE s.stop_code = '20030' AND r.route_short_name IS NOT NULL
    AND t.service_id IN (SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)
  GROUP BY r.route_short_name, st.departure_time, st.stop_id, s.stop_name),
q AS (SELECT *, CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS s FROM b),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY route_short_name ORDER BY s, stop_id, direction_id NULLS LAST) AS INT) AS rank
      FROM q WHERE s >= 28800)
SELECT route_short_name, rank, departure_time, stop_id, stop_name, direction_id FROM k WHERE rank <= 5
