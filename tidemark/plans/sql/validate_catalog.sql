-- Each catalog product's problems against what the table can store.
WITH p AS (SELECT * FROM products)
SELECT DISTINCT product_id, problem FROM (
  SELECT product_id, 'name_null' AS problem FROM p WHERE product_name IS NULL
  UNION ALL SELECT product_id, 'name_too_long' FROM p WHERE length(product_name) > 255
  UNION ALL SELECT product_id, 'name_space' FROM p
    WHERE product_name <> trim(product_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
  UNION ALL SELECT product_id, 'price_null' FROM p WHERE product_price IS NULL
  UNION ALL SELECT product_id, 'price_not_finite' FROM p
    WHERE product_price IS NOT NULL AND (isnan(product_price) OR abs(product_price) > 3.4028234663852886e38)
  UNION ALL SELECT product_id, 'price_not_positive' FROM p WHERE product_price <= 0
  UNION ALL SELECT product_id, 'category_null' FROM p WHERE category IS NULL
)
