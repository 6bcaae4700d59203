-- Remove every stored row of the employees in the batch.
DELETE FROM {catalogName}.{dataBaseName}.{tableName}
WHERE emp_id IN (SELECT emp_id FROM {source})
