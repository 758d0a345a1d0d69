-- uses: load_product_sales
SELECT * FROM load_product_sales
