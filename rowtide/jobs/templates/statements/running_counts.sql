-- Add each employee's totals for the batch to the stored ones. A row names the batch that it last
-- took, so that it is not added to again if a crash makes the job repeat that batch.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING (SELECT *, '{batch}' AS last_batch FROM {source}) AS s ON s.emp_id = t.emp_id
WHEN MATCHED AND t.last_batch IS DISTINCT FROM s.last_batch THEN UPDATE SET
    messages = t.messages + s.messages,
    first_seen = least(t.first_seen, s.first_seen),
    last_seen = greatest(t.last_seen, s.last_seen),
    min_salary = least(t.min_salary, s.min_salary),
    max_salary = greatest(t.max_salary, s.max_salary),
    last_batch = s.last_batch
WHEN NOT MATCHED THEN INSERT *
