-- Keep the full history: add every record, without matching.
INSERT INTO {catalogName}.{dataBaseName}.{tableName} BY NAME
SELECT * FROM {source}
