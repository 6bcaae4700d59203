-- Upsert, but never overwrite a row with a record whose ts is lower. Null is the lowest ts.
MERGE INTO {catalogName}.{dataBaseName}.{tableName} AS t
USING {source} AS s ON s.emp_id = t.emp_id AND {spread}
WHEN MATCHED AND (t.ts IS NULL OR s.ts >= t.ts) THEN UPDATE SET *
WHEN NOT MATCHED AND s.emp_id IS NOT NULL THEN INSERT *
