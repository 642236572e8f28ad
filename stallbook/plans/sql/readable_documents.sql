WITH objects AS (SELECT doc_id, dt, body, if(json_valid(body), body, 'null') AS doc FROM bronze_documents)
SELECT *
FROM objects
WHERE json_type(doc) = 'OBJECT'
  AND doc_id NOT IN (
      SELECT doc_id
      FROM (
          SELECT doc_id, unnest(json_extract(doc, ['orders', 'sellers', 'products', 'customers'])) AS list FROM objects
      )
      WHERE json_type(list) NOT IN ('NULL', 'ARRAY') OR NOT list_has_all(['OBJECT'], json_type(list, '$[*]'))
  )
