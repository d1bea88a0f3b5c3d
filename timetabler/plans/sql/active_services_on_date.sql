-- Services flagged for Saturday.
SELECT DISTINCT service_id FROM calendar WHERE coalesce(saturday, 0) = 1
