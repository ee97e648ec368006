{products}
SELECT lower(trim(brand, ' ')) AS brand_key, COUNT(*) AS n_rows, COUNT(star_rating) AS n_rated,
       AVG(star_rating) AS mean_rating, STDDEV_SAMP(star_rating) AS stddev_rating,
       MIN(sale_price) AS min_sale_price, MAX(sale_price) AS max_sale_price
FROM scanned GROUP BY lower(trim(brand, ' '))
