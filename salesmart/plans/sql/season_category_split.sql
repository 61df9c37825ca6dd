-- uses: order_lines, products, season_category_lines, season_category_features
SELECT order_id, source, product_source, season, category_code, weight,
       CAST(('0x' || substr(md5(concat_ws(':', '404', COALESCE(CAST(order_id AS VARCHAR), ''),
                                          COALESCE(source, ''), COALESCE(product_source, ''),
                                          COALESCE(CAST(season AS VARCHAR), ''),
                                          COALESCE(CAST(category_code AS VARCHAR), ''),
                                          COALESCE(CAST(weight AS VARCHAR), ''), CAST(copy AS VARCHAR))),
                            1, 8)) AS BIGINT) / 4294967296.0 < 0.15 AS is_test
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, source, product_source, season, category_code,
                                                weight) - 1 AS copy
      FROM season_category_features)
