SELECT pos, product_name FROM (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, product_name FROM catalog_rows
) WHERE pos >= 5 AND pos < 10
