-- Add the first record of each employee that the table lacks, with its text tidied up.
INSERT INTO {catalogName}.{dataBaseName}.{tableName}
SELECT
    emp_id, trim(r.employee_name), trim(r.department), upper(trim(r.state)),
    r.salary, r.age, r.bonus, r.ts
FROM (
    SELECT emp_id, min_by(struct(*), struct(msg_time, partition_id, msg_offset)) AS r
    FROM {messages}
    WHERE emp_id IS NOT NULL
    GROUP BY emp_id
)
ANTI JOIN (SELECT DISTINCT emp_id FROM {catalogName}.{dataBaseName}.{tableName}) USING (emp_id)
