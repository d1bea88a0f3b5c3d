-- The 20 stop ids with the most calls.
WITH calls AS (SELECT stop_id, count(*) AS calls FROM (SELECT DISTINCT stop_id, trip_id, stop_sequence FROM stop_times) GROUP BY stop_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY calls DESC, stop_id) AS INT) AS rank, stop_id, calls FROM calls)
SELECT rank, r.stop_id, s.stop_name, calls FROM ranked r LEFT JOIN stops s ON s.stop_id = r.stop_id
WHERE rank <= 20 ORDER BY rank
