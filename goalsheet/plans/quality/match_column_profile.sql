WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM match_results)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM match_results) AS nr_rows,
       (SELECT count(*) FROM match_results) - coalesce(sum(n), 0)::BIGINT AS nr_null,
       count(value) AS nr_distinct, coalesce(max(n), 0) AS top_count
FROM (DESCRIBE match_results) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
