-- Every request's largest gender buckets.
-- uses: search_facets
SELECT * EXCLUDE (facet) FROM search_facets WHERE facet = 'gender'
