-- Every request's largest age buckets.
-- uses: search_facets
SELECT * EXCLUDE (facet) FROM search_facets WHERE facet = 'age'
