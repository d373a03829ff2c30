WITH RECURSIVE details AS (
    SELECT user_id, 'email' AS kind, lower(trim(email, ' ')) AS detail FROM user_changes WHERE op <> 'D'
    UNION
    SELECT user_id, 'address', trim(address, ' ') FROM user_changes WHERE op <> 'D'),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM details AS a JOIN details AS b USING (kind, detail) WHERE detail <> ''),
reach(user_id, other_id) AS (
    SELECT user_id, user_id FROM details
    UNION
    SELECT reach.user_id, links.other_id FROM reach JOIN links ON links.user_id = reach.other_id)
SELECT user_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
