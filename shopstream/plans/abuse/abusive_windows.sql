-- Every five-minute window that breaks the coupon rule, found by copying each action into its sixty windows.
-- uses: actions
SELECT mid, end_ms,
       list_sort(list(DISTINCT uid) FILTER (evid = 'coupon' AND uid <> '')) AS uids,
       coalesce(list_sort(list(DISTINCT itemid) FILTER (evid = 'coupon' AND itemid <> '')), []) AS item_ids,
       list(evid ORDER BY ts, seq) FILTER (evid IS NOT NULL) AS events
FROM (SELECT mid, uid, itemid, evid, ts, seq, (ts // 5000 + unnest(range(1, 61))) * 5000 AS end_ms FROM actions)
GROUP BY mid, end_ms
HAVING len(uids) >= 3 AND NOT list_contains(events, 'clickItem')
