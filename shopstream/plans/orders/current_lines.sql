-- The last accepted message of each line.
-- uses: line_messages
SELECT * FROM line_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
