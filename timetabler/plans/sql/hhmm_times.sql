-- Distinct departure times as padded HH:MM and seconds.
SELECT departure_time,
  CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
       THEN lpad(split_part(departure_time, ':', 1), 2, '0') || ':' || split_part(departure_time, ':', 2) END AS hhmm,
  CASE WHEN regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
       THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60
            + CAST(split_part(departure_time, ':', 3) AS INT) END AS seconds
FROM (SELECT DISTINCT departure_time FROM stop_times WHERE departure_time IS NOT NULL)
