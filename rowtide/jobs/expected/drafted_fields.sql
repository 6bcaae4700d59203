WITH fields AS (
    SELECT topic, field_name, list_distinct(list(kind)) AS kinds, count(kind) AS filled_messages
    FROM payload_members
    GROUP BY topic, field_name
),
topics AS (SELECT topic, count(members) AS readable FROM payloads GROUP BY topic)
SELECT
    topic,
    field_name,
    CASE
        WHEN kinds = [] THEN 'null'
        WHEN kinds = ['int'] THEN 'int'
        WHEN kinds <@ ['int', 'long'] THEN 'long'
        WHEN kinds <@ ['int', 'long', 'huge', 'double'] THEN 'double'
        WHEN kinds = ['boolean'] THEN 'boolean'
        WHEN kinds = ['object'] THEN 'record'
        WHEN kinds = ['array'] THEN 'array'
        ELSE 'string'
    END AS avro_type,
    filled_messages < readable AS nullable,
    filled_messages
FROM fields JOIN topics USING (topic)
