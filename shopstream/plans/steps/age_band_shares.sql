-- Every request's age shares, one row each.
-- uses: search_shares
SELECT request_id, unnest(['Under 20', '20 to 29', '30 and over']) AS name,
       unnest([under_20, age_20_29, age_30_plus]) AS value
FROM search_shares
