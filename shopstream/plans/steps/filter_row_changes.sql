-- The entries that change at least one row.
-- uses: read_changelog
SELECT seq, table_name, change_type, images FROM read_changelog WHERE entry_type = 'ROWDATA' AND images > 0
