-- Well-formed change entries with their number of images.
-- uses: change_entries
SELECT seq, entry_type, table_name, change_type, CAST(len(images) AS INTEGER) AS images FROM change_entries
