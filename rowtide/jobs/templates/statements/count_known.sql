-- A dry run: how many rows of the batch are about stored employees.
SELECT count(*)
FROM {source}
SEMI JOIN (SELECT DISTINCT emp_id FROM {catalogName}.{dataBaseName}.{tableName}) USING (emp_id)
