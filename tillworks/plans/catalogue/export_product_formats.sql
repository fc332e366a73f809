SELECT unnest(['parquet', 'orc', 'csv', 'json']) AS file_format,
       product_id, title, brand, category_id, tags, box.weight_g AS weight_g, description, listed_at
FROM products
