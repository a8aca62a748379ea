-- Every cleaned review that has a product, with the product's attributes.
SELECT f.review_id, f.parent_asin, f.rating, f.review_month, d.product_title, d.main_category, d.store, d.price, d.price_status
FROM {{fact_review_build}} f JOIN {{dim_product_build}} d ON f.parent_asin = d.parent_asin
