SELECT source, id, count(*) AS n, (SELECT count(DISTINCT order_id) FROM items i WHERE i.source = items.source) AS baskets FROM items GROUP BY ALL
