-- Every request's gender shares, one row each.
-- uses: search_shares
SELECT request_id, unnest(['Male', 'Female']) AS name, unnest([male, female]) AS value FROM search_shares
