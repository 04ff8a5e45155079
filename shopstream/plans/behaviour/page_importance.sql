-- PageRank over the observed moves after twenty iterations.
-- uses: page_flows
WITH RECURSIVE links AS (SELECT pgid, npgid, sum(moves) AS moves FROM page_flows GROUP BY ALL),
app_pages AS (
    SELECT page_id, count(*) OVER () AS n,
           (SELECT CAST(coalesce(sum(moves), 0) AS BIGINT) FROM links WHERE npgid = page_id) AS moves_in,
           (SELECT CAST(coalesce(sum(moves), 0) AS BIGINT) FROM links WHERE pgid = page_id) AS moves_out
    FROM (SELECT pgid AS page_id FROM links UNION SELECT npgid FROM links)
),
chances AS (
    SELECT pgid, npgid, 0.15 / n + 0.85 * if(moves_out = 0, 1 / n, coalesce(moves, 0) / moves_out) AS chance
    FROM (SELECT page_id AS pgid, n, moves_out, unnest((SELECT list(page_id) FROM app_pages)) AS npgid FROM app_pages)
    LEFT JOIN links USING (pgid, npgid)
),
scores AS (
    SELECT 0 AS iteration, page_id, 1 / n AS score FROM app_pages
    UNION ALL
    SELECT iteration + 1, npgid, sum(score * chance)
    FROM scores JOIN chances ON pgid = page_id
    WHERE iteration < 20
    GROUP BY iteration, npgid
)
SELECT page_id, score, moves_in, moves_out FROM scores JOIN app_pages USING (page_id) WHERE iteration = 20
