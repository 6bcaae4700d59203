-- Remove every stored row of the employees in the batch.
SELECT if(s.emp_id IS NULL, 'keep', 'delete') AS merge_action, t.*
FROM {catalogName}.{dataBaseName}.{tableName} AS t
{outer} JOIN {source} AS s ON s.emp_id = t.emp_id
WHERE t.emp_id IS NOT NULL
