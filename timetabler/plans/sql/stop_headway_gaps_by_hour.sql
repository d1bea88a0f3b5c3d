-- Longest wait for the next departure per stop and service hour on Saturday, over all routes.
WITH trips_on AS (SELECT DISTINCT trip_id FROM trips WHERE service_id IN (
    SELECT service_id FROM calendar WHERE coalesce(saturday, 0) = 1)),
t AS (SELECT DISTINCT st.stop_id, CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS s
      FROM stop_times st JOIN trips_on tr ON tr.trip_id = st.trip_id),
g AS (SELECT stop_id, s, s // 3600 AS hour, lead(s) OVER (PARTITION BY stop_id ORDER BY s) - s AS gap
      FROM t WHERE s IS NOT NULL),
m AS (SELECT *, max(gap) OVER (PARTITION BY stop_id, hour) AS longest FROM g)
SELECT stop_id, CAST(hour AS INT) AS hour, count(*) AS departures, CAST(max(gap) AS INT) AS longest_gap_s,
       CASE WHEN max(gap) IS NOT NULL THEN printf('%02d:%02d:%02d', min(s) FILTER (WHERE gap = longest) // 3600,
            (min(s) FILTER (WHERE gap = longest) % 3600) // 60, min(s) FILTER (WHERE gap = longest) % 60) END AS gap_starts_at
FROM m GROUP BY stop_id, hour
