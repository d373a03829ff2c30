WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM completed_orders JOIN order_items USING (order_id)
          WHERE product_id IS NOT NULL))
SELECT a.product_id, b.product_id AS other_product_id,
       CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INT) AS pair_rank,
       count(*) AS pair_orders, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY pair_rank <= 5
