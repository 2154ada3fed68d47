SELECT asset_id, dataset, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM ${json_arrays}
