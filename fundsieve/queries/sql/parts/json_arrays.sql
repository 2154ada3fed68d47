-- Each asset with its array of objects in `records`, which is null if it holds anything else.
WITH arrays AS (
  SELECT asset_id, dataset,
         CASE WHEN json_type(try_cast(json_text AS JSON)) = 'ARRAY'
              THEN json_extract(json_text, '$[*]') END AS elements
  FROM json_assets
)
SELECT asset_id, dataset,
       CASE WHEN dataset IN ('customers', 'transactions', 'alerts')
             AND len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
            THEN elements END AS records
FROM arrays
