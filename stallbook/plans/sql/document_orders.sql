-- The orders of the readable documents, in the columns of the raw feed.
SELECT [doc_id, position] AS seq, dt AS batch_date,
       record ->> 'order_id' AS order_id, record ->> 'seller_id' AS seller_id,
       record ->> 'customer_id' AS customer_id, record ->> 'product_id' AS product_id,
       record ->> 'quantity' AS quantity, record ->> 'unit_price' AS unit_price,
       record ->> 'total_amount' AS total_amount, record ->> 'status' AS status, record ->> 'dt' AS dt
FROM (
    SELECT doc_id, dt, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
    FROM (SELECT doc_id, dt, json_extract(doc, '$.orders[*]') AS records FROM $readable_documents)
)
