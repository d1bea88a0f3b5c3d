-- Stops holding more than 0.75% of all stop-time rows, with exact counts.
WITH c AS (SELECT stop_id, count(*) AS calls_estimate FROM stop_times GROUP BY stop_id)
SELECT stop_id, calls_estimate FROM c WHERE calls_estimate > (SELECT sum(calls_estimate) FROM c) * 0.0075
