-- First and last departure of each route per weekday.
WITH days AS (
  SELECT service_id, 0 AS day_index FROM calendar WHERE sunday = 1 UNION ALL
  SELECT service_id, 1 FROM calendar WHERE monday = 1 UNION ALL
  SELECT service_id, 2 FROM calendar WHERE tuesday = 1 UNION ALL
  SELECT service_id, 3 FROM calendar WHERE wednesday = 1 UNION ALL
  SELECT service_id, 4 FROM calendar WHERE thursday = 1 UNION ALL
  SELECT service_id, 5 FROM calendar WHERE friday = 1 UNION ALL
  SELECT service_id, 6 FROM calendar WHERE saturday = 1),
t AS (SELECT tr.route_id, d.day_index, CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS s
      FROM stop_times st JOIN trips tr ON tr.trip_id = st.trip_id JOIN days d ON d.service_id = tr.service_id),
a AS (SELECT route_id, day_index, min(s) AS lo, max(s) AS hi FROM t WHERE s IS NOT NULL GROUP BY ALL)
SELECT route_id, day_index, printf('%02d:%02d:%02d', lo // 3600, (lo % 3600) // 60, lo % 60) AS first_departure, printf('%02d:%02d:%02d', hi // 3600, (hi % 3600) // 60, hi % 60) AS last_departure,
       CAST(floor((hi - lo) / 60) AS INT) AS span_min
FROM a
