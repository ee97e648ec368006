-- Shared typed scan of product rows (prefix of the product queries).
WITH scanned AS (
  SELECT
    CASE WHEN product_name IN ('', 'NA') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN product_url IN ('', 'NA') THEN NULL ELSE product_url END AS product_url,
    CASE WHEN brand IN ('', 'NA') THEN NULL ELSE brand END AS brand,
    CASE WHEN regexp_full_match(sale_price, '[+-]?[0-9]+') THEN TRY_CAST(sale_price AS BIGINT) END AS sale_price,
    CASE WHEN regexp_full_match(mrp, '[+-]?[0-9]+') THEN TRY_CAST(mrp AS BIGINT) END AS mrp,
    CASE WHEN regexp_full_match(discount_percentage, '[+-]?[0-9]+') THEN TRY_CAST(discount_percentage AS BIGINT) END AS discount_percentage,
    CASE WHEN regexp_full_match(number_of_ratings, '[+-]?[0-9]+') THEN TRY_CAST(number_of_ratings AS BIGINT) END AS number_of_ratings,
    CASE WHEN regexp_full_match(number_of_reviews, '[+-]?[0-9]+') THEN TRY_CAST(number_of_reviews AS BIGINT) END AS number_of_reviews,
    CASE WHEN upc IN ('', 'NA') THEN NULL ELSE upc END AS upc,
    CASE WHEN regexp_full_match(star_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(star_rating AS DOUBLE) END AS star_rating,
    CASE WHEN ram IN ('', 'NA') THEN NULL ELSE ram END AS ram,
    line_no
  FROM catalog_rows
)
