-- Every table named like %_orders (a_orders, c_orders) over the superset of columns.
SELECT order_id, customer_id, order_date, order_status, channel, _source_file, _file_row, _loaded_at,
       'a_orders' AS _source_relation
FROM a_orders
UNION ALL
SELECT order_id, customer_id, order_date, order_status, NULL, _source_file, _file_row, _loaded_at, 'c_orders'
FROM c_orders
