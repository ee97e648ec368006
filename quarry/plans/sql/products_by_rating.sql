{products}
SELECT row_number() OVER (ORDER BY star_rating DESC NULLS LAST, line_no ASC) AS pos,
       line_no, product_name, brand, star_rating
FROM scanned
