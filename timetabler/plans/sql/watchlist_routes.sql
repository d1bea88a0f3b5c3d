-- Distinct route names per watchlist: text before the first pipe, stripped of Unicode white space.
SELECT DISTINCT list_id, name AS route_short_name FROM (
  SELECT list_id,
         regexp_replace(split_part(line, '|', 1),
                        '^[\s\x0b\x1c-\x1f\x{85}\pZ]+|[\s\x0b\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS name
  FROM watch_lines)
WHERE name <> ''
