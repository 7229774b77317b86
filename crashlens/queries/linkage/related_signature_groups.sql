-- uses: sync_bug_links
WITH RECURSIVE related AS (
    SELECT DISTINCT a.signature, b.signature AS other FROM sync_bug_links a JOIN sync_bug_links b USING (bug_id)
), reach AS (
    SELECT signature, signature AS origin FROM related GROUP BY signature HAVING signature = min(other)
    UNION
    SELECT other, origin FROM reach JOIN related USING (signature)
), members AS (
    SELECT signature, min(origin) AS group_signature FROM reach GROUP BY ALL
), bugs AS (
    SELECT group_signature, count(DISTINCT signature) AS group_size, count(DISTINCT bug_id) AS group_bugs
    FROM members JOIN sync_bug_links USING (signature)
    GROUP BY ALL
), crashes AS (
    SELECT group_signature, count(*) AS group_crashes FROM members JOIN reports USING (signature) GROUP BY ALL
)
SELECT * FROM members JOIN bugs USING (group_signature) JOIN crashes USING (group_signature)
