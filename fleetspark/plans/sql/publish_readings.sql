-- Each non-empty trimmed telemetry line, once per occurrence.
SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS value FROM reading_lines WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
