SELECT seq[1] AS doc_id, batch_date AS dt, seq[2]::INTEGER AS position, order_id, seller_id, customer_id, product_id,
       try_cast(regexp_extract(COLUMNS('^(quantity|unit_price|total_amount)$'),
                               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE),
       status, records.dt AS order_dt
FROM $document_orders records
