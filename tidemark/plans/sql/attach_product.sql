-- Catalog name and FLOAT price for each raw request.
WITH t AS (
  SELECT request_id, received_at,
    trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p
  FROM incoming_activity
), c AS (
  SELECT request_id, received_at, CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS product_id
  FROM t
)
SELECT c.request_id, c.received_at, c.product_id, pr.product_name, CAST(pr.product_price AS FLOAT) AS product_price
FROM c LEFT JOIN products pr ON pr.product_id = c.product_id
