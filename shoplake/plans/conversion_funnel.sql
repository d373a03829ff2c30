SELECT *, clicks / nullif(views, 0) AS click_rate, add_to_carts / nullif(clicks, 0) AS cart_rate,
       purchases / nullif(add_to_carts, 0) AS purchase_rate
FROM (SELECT referrer,
             count(*) FILTER (event_type = 'view') AS views,
             count(*) FILTER (event_type = 'click') AS clicks,
             count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
             count(*) FILTER (event_type = 'purchase') AS purchases
      FROM first_events GROUP BY referrer)
