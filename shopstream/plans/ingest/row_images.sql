-- One row per image of every entry that changes rows.
-- uses: change_entries
SELECT seq, CAST(generate_subscripts(images, 1) - 1 AS INTEGER) AS pos, arrival_ts, table_name, change_type,
       unnest(images) AS image
FROM change_entries
WHERE entry_type = 'ROWDATA'
