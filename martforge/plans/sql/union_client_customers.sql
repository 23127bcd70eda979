-- Both customer feeds over the superset of their columns, tagged with their table.
SELECT customer_id, first_name, last_name, email, loyalty_tier, signup_source, is_active,
       _source_file, _file_row, _loaded_at, CAST(NULL AS VARCHAR) AS customer_name,
       CAST(NULL AS VARCHAR) AS segment, 'a_customers' AS _source_relation
FROM a_customers
UNION ALL
SELECT customer_id, NULL, NULL, email, NULL, NULL, is_active, _source_file, _file_row, _loaded_at,
       customer_name, segment, 'c_customers'
FROM c_customers
