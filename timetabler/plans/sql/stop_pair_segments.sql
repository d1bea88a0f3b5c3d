-- Links between consecutive stops of each trip.
WITH rows AS (SELECT trip_id, stop_sequence, stop_id, CASE WHEN regexp_matches(arrival_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(arrival_time, ':', 1) AS INT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INT) * 60 + CAST(split_part(arrival_time, ':', 3) AS INT) END AS arr, CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$') THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS dep FROM (SELECT DISTINCT * FROM stop_times)),
l AS (SELECT trip_id, stop_id AS from_stop_id,
        lead(stop_id) OVER w AS to_stop_id, lead(arr) OVER w - dep AS run_s, lead(stop_sequence) OVER w AS nxt
      FROM rows WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_id, arr NULLS FIRST, dep NULLS FIRST))
SELECT from_stop_id, to_stop_id, count(DISTINCT trip_id) AS trips, min(run_s) AS min_run_s, max(run_s) AS max_run_s
FROM l WHERE nxt IS NOT NULL GROUP BY ALL
