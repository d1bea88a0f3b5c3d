-- Weekdays each service runs on, Sunday = 0.
SELECT service_id, 0 AS day_index, 'sunday' AS day_name FROM calendar WHERE sunday = 1 UNION ALL
SELECT service_id, 1, 'monday' FROM calendar WHERE monday = 1 UNION ALL
SELECT service_id, 2, 'tuesday' FROM calendar WHERE tuesday = 1 UNION ALL
SELECT service_id, 3, 'wednesday' FROM calendar WHERE wednesday = 1 UNION ALL
SELECT service_id, 4, 'thursday' FROM calendar WHERE thursday = 1 UNION ALL
SELECT service_id, 5, 'friday' FROM calendar WHERE friday = 1 UNION ALL
SELECT service_id, 6, 'saturday' FROM calendar WHERE saturday = 1
