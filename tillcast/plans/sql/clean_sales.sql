-- uses: typed_sales
SELECT store_id AS sales_store_id, day AS sales_date, product_name, units AS units_sold, amount AS sales_amount
FROM typed_sales
