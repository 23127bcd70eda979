-- Empty strings to NULL in every text column of the raw client A customer feed.
SELECT nullif(customer_id, '') AS customer_id, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, nullif(email, '') AS email, nullif(loyalty_tier, '') AS loyalty_tier,
       nullif(signup_source, '') AS signup_source, nullif(is_active, '') AS is_active,
       nullif(_source_file, '') AS _source_file, _file_row, _loaded_at
FROM a_customers
