-- The well-formed entries of the change log, with their row images as a list.
WITH entries AS (SELECT seq, arrival_ts, CASE WHEN json_valid(payload) THEN payload END AS doc FROM change_log)
SELECT seq, arrival_ts, doc ->> 'entry_type' AS entry_type, doc ->> 'table' AS table_name,
       doc ->> 'type' AS change_type, json_extract(doc, '$.data[*]') AS images
FROM entries
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.entry_type', '$.table', '$.type']))
  AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
  AND list_has_all(['OBJECT'], json_type(doc, '$.data[*]'))
  AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.data[*].*'))
