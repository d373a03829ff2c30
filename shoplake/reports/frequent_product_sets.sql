WITH members AS (
    SELECT DISTINCT order_id, product_id FROM live_orders JOIN order_items USING (order_id) WHERE product_id IS NOT NULL),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM members AS a JOIN members AS b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5),
threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN members USING (order_id) WHERE twos.ids[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 5),
fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN members USING (order_id) WHERE threes.ids[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= 5)
SELECT array_to_string(ids, ',') AS product_ids, CAST(len(ids) AS INT) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY ids
