-- Every changed row by its place and id.
-- uses: row_images
SELECT seq, pos, table_name, change_type, image ->> 'id' AS row_id FROM row_images
