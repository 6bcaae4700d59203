WITH fields AS (
    SELECT
        *,
        unnest(['salary', 'age', 'bonus', 'ts']) AS field_name,
        unnest([salary, age, bonus, ts]) AS decoded
    FROM records
),
lost AS (
    SELECT *, trim(regexp_extract(members[field_name], '^("-?\d+"|-?\d+\.0)$'), '"') AS meant
    FROM fields
    WHERE decoded IS NULL AND members[field_name] IS NOT NULL
)
SELECT
    partition_id,
    msg_offset,
    field_name,
    emp_id,
    if(field_name = 'ts', try_cast(meant AS BIGINT), try_cast(meant AS INT)) AS recovered
FROM lost
