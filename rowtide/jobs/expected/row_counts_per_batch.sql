WITH steps AS (
    SELECT *, lag(record) OVER (PARTITION BY emp_id ORDER BY batch_id) AS previous
    FROM reduced_changes
),
effects AS (
    SELECT
        batch_id,
        s.emp_id IS NULL OR (t.emp_id IS NULL AND previous IS NULL) AS inserted,
        record IS DISTINCT FROM coalesce(previous, t) AS differs
    FROM steps AS s LEFT JOIN employees AS t ON s.emp_id = t.emp_id
)
SELECT
    batch_id,
    (SELECT count(*) FROM changes WHERE changes.batch_id = effects.batch_id) AS source_rows,
    count(*) FILTER (inserted) AS inserted_rows,
    count(*) FILTER (NOT inserted) AS updated_rows,
    count(*) FILTER (NOT inserted AND differs) AS changed_rows,
    (SELECT count(*) FROM employees) + sum(inserted_rows) OVER (ORDER BY batch_id)::BIGINT
        AS table_rows
FROM effects
GROUP BY batch_id
