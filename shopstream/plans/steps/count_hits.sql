-- Every request's number of hits.
-- uses: search_shares
SELECT request_id, total FROM search_shares
