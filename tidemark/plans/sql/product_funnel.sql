-- Views, cart additions, purchases and purchase share of views per product.
SELECT product_id,
  count(*) FILTER (WHERE event_type = 'view') AS n_view,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_cart,
  count(*) FILTER (WHERE event_type = 'purchase') AS n_purchase,
  CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
       THEN CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
            / count(*) FILTER (WHERE event_type = 'view') END AS purchase_rate
FROM activity_log GROUP BY product_id
