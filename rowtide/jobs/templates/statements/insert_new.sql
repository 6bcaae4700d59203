-- Insert new employees and never change a stored one.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id AND {spread}
WHEN NOT MATCHED AND s.emp_id IS NOT NULL THEN INSERT *
