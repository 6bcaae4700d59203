WITH messages AS (
    SELECT true AS is_employee_log, * FROM employee_messages
    UNION ALL
    SELECT false, * FROM hr_messages
),

-- Invalid UTF-8 is cut into characters and beginnings of characters; the latter become U+FFFD.
texts AS (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(
            hex(msg_value),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..')
    ], '')) AS text
    FROM messages
),

-- Where something follows the first object, that is the shortest valid text up to a brace.
documents AS (
    SELECT *, string_split(text, '}') AS pieces, if(json_valid(text), text, list_filter(
        [array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))],
        lambda head: json_valid(head))[1]) AS document
    FROM texts
),

listed AS (
    SELECT *, json_keys(document) AS names, document -> '$.*' AS member_values FROM documents
),

-- Every message with the members of its payload, which are null if that is unreadable.
payloads AS (
    SELECT
        * EXCLUDE (text, pieces, document, names, member_values),
        row_number() OVER (ORDER BY msg_time, partition_id, msg_offset) AS log_order,
        msg_time < TIMESTAMPTZ '2025-03-10 00:00:00+00' AS in_first_week,
        if(json_type(document) = 'OBJECT', map_from_entries([
            (name, nullif(member_values[n]::VARCHAR, 'null'))
            FOR name, n IN names IF NOT list_contains(names[n + 1:], name)
        ]), NULL) AS members,
        members['emp_id'] ->> '$' AS emp_id
    FROM listed
),

records AS (
    SELECT *, record.* EXCLUDE (emp_id)
    FROM (
        SELECT *, {
            emp_id: emp_id,
            employee_name: members['employee_name'] ->> '$',
            department: members['department'] ->> '$',
            state: members['state'] ->> '$',
            salary: try_cast(regexp_extract(members['salary'], '^-?\d+$') AS INT),
            age: try_cast(regexp_extract(members['age'], '^-?\d+$') AS INT),
            bonus: try_cast(regexp_extract(members['bonus'], '^-?\d+$') AS INT),
            ts: try_cast(regexp_extract(members['ts'], '^-?\d+$') AS BIGINT)
        } AS record
        FROM payloads
        WHERE is_employee_log
    )
),

last_records AS (
    FROM records
    WHERE emp_id IS NOT NULL
    QUALIFY log_order = max(log_order) OVER (PARTITION BY emp_id)
),

payload_members AS (
    SELECT is_employee_log, topic, msg_time, entry.key AS field_name, CASE
        WHEN NOT regexp_full_match(entry.value, '-?\d+') THEN lower(json_type(entry.value))
        WHEN try_cast(entry.value AS INT) IS NOT NULL THEN 'int'
        WHEN try_cast(entry.value AS BIGINT) IS NOT NULL THEN 'long'
        WHEN entry.value IS NOT NULL THEN 'huge'
    END AS kind
    FROM (SELECT *, unnest(map_entries(members)) AS entry FROM payloads)
),

profiles AS (
    SELECT
        partition_id,
        msg_offset,
        log_order,
        emp_id,
        members['badge'] ->> '$' AS badge,
        CASE members['active'] WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
        try_cast(members['fte'] AS FLOAT) AS fte,
        try_cast(members['rating'] AS DOUBLE) AS rating,
        try_cast(regexp_extract(members['hired_on'], '^"(\d{4}-\d\d-\d\d)"$', 1) AS DATE)
            AS hired_on,
        coalesce(
            try_cast(regexp_extract(members['updated_at'], '^"(\d{4}-.*)"$', 1) AS TIMESTAMPTZ),
            try(to_timestamp(regexp_extract(members['updated_at'], '^-?\d+$')::BIGINT))
        ) AS updated_at,
        members['address'] ->> '$.city' AS city,
        members['address'] ->> '$.postcode' AS postcode,
        try_cast((members['address'] -> '$.geo.lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast((members['address'] -> '$.geo.lon')::VARCHAR AS DOUBLE) AS lon,
        if(members['skills'] ^@ '[', members['skills'] ->> '$[*]', NULL) AS skills,
        try_cast(members['allowances']::JSON AS MAP(VARCHAR, INT)) AS allowances
    FROM payloads
    WHERE NOT is_employee_log AND topic = 'profiles'
),

timesheets AS (
    SELECT
        * EXCLUDE (day, instant),
        if(year(day) BETWEEN 1 AND 9999, day, NULL) AS work_date,
        if(year(make_timestamp(epoch_us(instant))) BETWEEN 1 AND 9999, instant, NULL) AS clock_in,
        try_cast(regexp_extract(members['minutes_worked'], '^-?\d+$') AS INT) AS minutes_worked
    FROM (
        SELECT
            *,
            coalesce(
                try(DATE '1970-01-01' + regexp_extract(members['work_date'], '^-?\d+$')::INT),
                try(regexp_extract(members['work_date'], '^"(\d{4}-\d\d-\d\d)"$', 1)::DATE)
            ) AS day,
            coalesce(
                try(make_timestamptz(regexp_extract(members['clock_in'], '^-?\d{1,18}$')::BIGINT)),
                try(regexp_extract(
                    members['clock_in'],
                    '^"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d))"$',
                    1)::TIMESTAMPTZ)
            ) AS instant
        FROM payloads
        WHERE NOT is_employee_log AND topic = 'timesheets'
    )
),

changes AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (change_id, batch_id))) AS record FROM staged_changes
),

-- The changes that count: the last of each id in each batch, and all without an id.
reduced_changes AS (
    FROM changes
    QUALIFY emp_id IS NULL
        OR row_number() OVER (PARTITION BY batch_id, emp_id ORDER BY change_id DESC) = 1
),

read_positions AS (
    SELECT DISTINCT ON (consumer_group, partition_id) consumer_group, partition_id, next_offset
    FROM offset_commits
    ORDER BY committed_at DESC, next_offset DESC
)
