-- uses: order_lines, dated_lines
SELECT source, day, (SELECT count(*) FROM dated_lines l WHERE l.source = d.source AND l.ordered = d.day) AS ordered_lines,
       (SELECT count(*) FROM dated_lines l WHERE l.source = d.source AND l.shipped = d.day) AS shipped_lines,
       (SELECT count(*) FROM dated_lines l WHERE l.source = d.source AND l.ordered <= d.day AND coalesce(l.shipped > d.day, true)) AS open_lines,
       (SELECT coalesce(sum(amount), 0) FROM dated_lines l WHERE l.source = d.source AND l.ordered <= d.day AND coalesce(l.shipped > d.day, true)) AS open_value
FROM (
  SELECT source, CAST(unnest(generate_series(least(min(ordered), min(shipped)), greatest(max(ordered), max(shipped)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM dated_lines GROUP BY source
) d
