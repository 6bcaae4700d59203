-- Overwrite every stored row of a known employee, nulls included, and insert all other records.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id AND {spread}
WHEN MATCHED THEN UPDATE SET *
WHEN NOT MATCHED THEN INSERT *
