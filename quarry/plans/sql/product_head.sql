{products}
SELECT row_number() OVER (ORDER BY line_no) AS pos, line_no, product_name, sale_price, star_rating
FROM scanned ORDER BY line_no LIMIT 5
