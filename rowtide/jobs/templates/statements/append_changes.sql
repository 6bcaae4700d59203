-- Add the record of every staged change, without matching.
INSERT INTO {catalogName}.{dataBaseName}.{tableName} BY NAME
SELECT * EXCEPT (change_id, batch_id) FROM {source}
