SELECT *, CAST(1 AS DOUBLE) AS threshold, coalesce(observed >= 1, false) AS passed
FROM (SELECT 'completeness' AS rule, column_name, filled / nullif((SELECT count(*) FROM fact), 0) AS observed
      FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact) ON COLUMNS(*) INTO NAME column_name VALUE filled)
      UNION ALL
      SELECT 'uniqueness', 'order_id', avg(CAST(repeats = 1 AS INT))
      FROM (SELECT count(*) OVER (PARTITION BY order_id) AS repeats FROM fact)
      UNION ALL
      SELECT 'row_count', '*', count(*) FROM fact)
