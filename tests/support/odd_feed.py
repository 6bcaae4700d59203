"""A small synthetic feed of mostly edge cases. All data, including corrupt rows, is test-only."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RECORD_FIELDS = [
    *[
        (name, pa.string())
        for name in ("emp_id", "employee_name", "department", "state")
    ],
    *[(name, pa.int32()) for name in ("salary", "age", "bonus")],
    ("ts", pa.int64()),
]
MESSAGE_FIELDS = [
    ("msg_key", pa.binary()),
    ("msg_value", pa.binary()),
    ("topic", pa.string()),
    ("partition_id", pa.int64()),
    ("msg_offset", pa.int64()),
    ("msg_time", TIMESTAMP_TYPE),
    ("time_type", pa.int32()),
]
TABLE_SCHEMAS = {
    "employee_messages": MESSAGE_FIELDS,
    "hr_messages": MESSAGE_FIELDS,
    "employees": RECORD_FIELDS,
    "employee_extract": RECORD_FIELDS,
    "staged_changes": [
        ("change_id", pa.int64()),
        ("batch_id", pa.int64()),
        *RECORD_FIELDS,
    ],
    "offset_commits": [
        ("consumer_group", pa.string()),
        ("partition_id", pa.int64()),
        ("next_offset", pa.int64()),
        ("committed_at", TIMESTAMP_TYPE),
    ],
    "schema_files": [("file_name", pa.string()), ("schema_text", pa.string())],
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
        ("props", pa.string()),
    ],
}

IDS = ["hot", "HOT", "hot ", "", "7", "null", "\ufffd", *(f"e{n}" for n in range(40))]
TEXTS = [
    *("IT", "it", " HR", "CA", "", "null", 'say " hi" \\', "a\nb\t"),
    *("é", "e\u0301", "😀", "\uffee"),
]
INTS = [0, -1, 18, 60, 61, 10_000, 150_000, 2**31 - 1, -(2**31)]
EPOCH_VALUES = [
    0,
    -1,
    5,
    5,
    1_741_500_000,
    1_741_500_000_000,
    2**63 - 1,
    -(2**63),
    2**53 + 1,
]

# Raw JSON literals, exactly as they appear in a payload.
EDGE_CASE_VALUES = [
    *('"12"', '"-012"', '" 12"', '"12\\n"', '"+3"', '"١٢"', '""', '"3000000000"'),
    *('"NaN"', '"true"', "7.0", "1.5", "-0.0", "3000000000", str(2**63)),
    *("true", "false", "null", "7"),
    *(
        "[]",
        '[1, "a b", null]',
        "{}",
        '{"z": 1, "a": {"salary": "x"}}',
        '"{\\"city\\": \\"x\\"}"',
    ),
    *('"[1]"', '"q\\u0022 r"', '"\\\\u0022 s"', '"\\\\\\u0022 t"', '" lead"'),
]
EDGE_CASE_NUMBERS = [
    *("1e3", "12.50e1", "1e-30", "1e30", "9007199254740993.0", "7.0000000000000001"),
    *("2147483648.0", "-9223372036854775808.0", '{"a": {"b": 1, "b": 2}, "age": 3}'),
    *(
        "6.99999999999999999999",
        "7.00000000000000000001",
        "0.0e99",
        "700e-2",
        "0.007E+3",
    ),
]
LEAVER_VALUES = {
    "reason": ['"erasure request"', '"erasure request"', '"Erasure request"', "7"]
}
MALFORMED_PAYLOADS = [
    *(
        None,
        None,
        None,
        b"",
        b" \n",
        b"null",
        b"17",
        b'"{}"',
        b"[]",
        b'[{"emp_id": "hot"}]',
    ),
    *(
        b"plain text",
        b"\x00\x01\xff\xfe",
        b'{"emp_id": "hot", "age": 3',
        b'{"emp_id": "hot",}',
    ),
    *(
        b'{"age": 1, "emp_id": "b\\q}',
        b'{"age": 1, "state": {"x": tru}}',
        b'{"age": 01}',
    ),
]
DATE_VALUES = [
    *(
        "20150",
        '"2025-03-03"',
        "0",
        "-1",
        "-719162",
        "-719163",
        "2932896",
        "2932897",
        "20150.0",
    ),
    *(
        '"2025-02-30"',
        '"0000-01-01"',
        '"0001-01-01"',
        '"1582-10-10"',
        '"20150"',
        '"unknown"',
    ),
]
TIMESTAMP_VALUES = [
    *(
        "0",
        "-1",
        "1741000000",
        "1741000000123456",
        str(2**63 - 1),
        "253402300799999999",
    ),
    *("253402300800000000", "-62135596800000000", "1.5", '"1741000000"', '"soon"'),
    *(
        '"2025-03-03T10:00:00Z"',
        '"2025-03-03T10:00:00.12-05:30"',
        '"2025-02-30T10:00:00Z"',
    ),
    *(
        '"0001-01-01T00:00:00+01:00"',
        '"9999-12-31T23:59:59.999999Z"',
        '"2025-03-03T10:61:00Z"',
    ),
]
PROFILE_VALUES = {
    "active": ["true", "false"],
    "fte": ["1", "0.6"],
    "rating": ["3.65", "1e-7", "12345678901234567890"],
    "badge": ["12", '"B-1"'],
    "hired_on": DATE_VALUES,
    "updated_at": TIMESTAMP_VALUES,
    "address": [
        '{"city": "A", "postcode": 99, "geo": {"lat": 1.5, "lon": "east"}}',
        '{"geo": [1, 2], "city": "B", "city": "C"}',
        '{"city": "D", "geo": {"lat": 2}, "geo": "gone"}',
    ],
    "skills": ['["a", "a", null, 5, ["b"], " c"]', "[null]"],
    "allowances": [
        '{"Meals": 5, "meals": 2147483647, "a b": null}',
        '{"x": 1, "y": "2", "x": 3}',
    ],
}
TIMESHEET_VALUES = {
    "work_date": DATE_VALUES,
    "clock_in": TIMESTAMP_VALUES,
    "minutes_worked": ["480", "-60"],
}
SCHEMA_TYPES = {
    "customers": {
        "emp_id": "string",
        "age": ["int", "null"],
        "ts": "long",
        "never_sent": "Other",
    },
    "timesheets": {
        "work_date": "date",
        "clock_in": {"logicalType": "timestamp-micros"},
    },
    "profiles": {
        "active": "boolean",
        "fte": "float",
        "address": {"type": "record", "fields": [{"name": "a b", "type": []}]},
        "skills": {"type": "array", "items": "bytes"},
        "allowances": [{"type": "map", "values": "int"}, {"type": "enum"}],
    },
    "leavers": {"emp_id": {"type": "array", "items": ["null", "string"]}},
    "no_fields": {},
    "wrapped": {"emp_id": {"type": "string"}},
}


def write_empty_feed(data_dir):
    _write(data_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def write_edge_case_feed(data_dir, seed=1):
    _write(data_dir, _EdgeCaseFeedGenerator(seed).tables())


def _write(data_dir, tables):
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(columns)
        rows = [dict(zip(schema.names, row)) for row in tables[name]]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")


class _EdgeCaseFeedGenerator(random.Random):
    def tables(self):
        employees = [self.record(self.emp_id(IDS[:30])) for _ in range(50)]
        employee_values = {
            **dict.fromkeys(
                ["employee_name", "department", "state", "job_title"], self.texts()
            ),
            **dict.fromkeys(
                ["salary", "age", "bonus"], [*map(str, INTS * 6), *EDGE_CASE_NUMBERS]
            ),
            "ts": [*map(str, EPOCH_VALUES * 6), *EDGE_CASE_NUMBERS],
        }
        return {
            "employee_messages": self.log("customers", employee_values, 600),
            "hr_messages": [
                *self.log("profiles", PROFILE_VALUES, 200),
                *self.log("timesheets", TIMESHEET_VALUES, 300),
                *self.log("leavers", LEAVER_VALUES, 20),
                *self.log("Leavers", LEAVER_VALUES, 12),
            ],
            "employees": [*employees, *employees[:5], (None,) * 8, (None,) * 8],
            "employee_extract": self.extract(employees),
            "staged_changes": self.changes(),
            "offset_commits": self.commits(),
            "schema_files": self.schema_files(),
            "events": self.events(),
        }

    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def emp_id(self, ids=IDS):
        return "hot" if self.random() < 1 / 3 else self.maybe(ids)

    def texts(self):
        return [json.dumps(text, ensure_ascii=self.random() < 0.5) for text in TEXTS]

    def record(self, emp_id):
        return emp_id, *map(
            self.maybe, [TEXTS, TEXTS[:4], TEXTS[2:5], INTS, INTS, INTS, EPOCH_VALUES]
        )

    def time(self):
        """Pick a timestamp from four days around the start of week two, with frequent ties."""
        micros = self.choice([-(10**11), -1, 0, 1, 59_999_999, 60_000_000, 10**11])
        return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(microseconds=micros)

    def payload(self, field_values):
        if self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)
        fields = [("emp_id", json.dumps(self.emp_id()))]
        names = [name for name in field_values if self.random() < 0.95]
        extra_names = [
            *field_values,
            "emp_id",
            "AGE",
            "\u212aey",
            "a.b",
            "",
            " ts",
            'q" r',
            "_unparsed",
        ]
        for name in names + self.sample(extra_names, self.choice([0, 0, 1, 2])):
            use_field_value = name in field_values and self.random() < 0.88
            fields.append(
                (
                    name,
                    self.choice(
                        field_values[name] if use_field_value else EDGE_CASE_VALUES
                    ),
                )
            )
        self.shuffle(fields)
        body = self.choice([",", " ,\n"]).join(
            f"{json.dumps(n)}: {v}" for n, v in fields
        )
        payload = (
            "{" + body + "}" + self.choice(["", "", "", ' "end', '{"age": 1}'])
        ).encode()
        return payload.replace(b"IT", b"I\xffT") if self.random() < 0.1 else payload

    def log(self, topic, field_values, count):
        """Generate messages with offset gaps, out-of-order timestamps and one skewed partition."""
        offsets = {0: 16_300, 1: 0, 5: 2**32}
        key_value_pairs = []
        messages = []
        for _ in range(count):
            key = self.choice([None, None, b"\xff", (self.emp_id() or "").encode()])
            is_retry = key_value_pairs and self.random() < 0.1
            key_value_pairs.append(
                self.choice(key_value_pairs)
                if is_retry
                else (key, self.payload(field_values))
            )
            partition = self.choice([0, 0, 0, 1, 5])
            offsets[partition] += self.choice([1] * 40 + [2, 9, 40_000])
            messages.append(
                (
                    *key_value_pairs[-1],
                    topic,
                    partition,
                    offsets[partition],
                    self.time(),
                    1,
                )
            )
        self.shuffle(messages)
        return messages

    def extract(self, employees):
        unchanged = {row[0]: row for row in employees[:12]}
        return [unchanged.get(emp_id) or self.record(emp_id) for emp_id in IDS[::2]]

    def changes(self):
        """Generate staged changes. Early batches duplicate only new IDs, so they pass a strict merge."""
        ids_by_batch = {
            -1: ["hot", "new", "new", None, None],
            2: ["new", "e1", "", None],
            3: [self.emp_id() for _ in range(40)] + ["late", "late"],
            9: ["late", "late", "e2"],
            10: [self.emp_id() for _ in range(40)],
            11: ["hot", "late", "newest"],
        }
        change_ids = self.sample(range(1000), 200)
        rows = [
            (change_ids.pop(), b, *self.record(emp_id))
            for b in ids_by_batch
            for emp_id in ids_by_batch[b]
        ]
        return rows + [
            row for row in rows if row[2] is None or row[1] == 10 and row[0] % 3 == 0
        ]

    def commits(self):
        groups = ["spark-consumer", "spark-consumer", "Spark-Consumer", ""]
        offsets = [0, 20, 16_384, 16_400, 56_400, 96_420, 2**32 + 30, 2**40]
        rows = [
            (
                self.choice(groups),
                self.choice([0, 0, 5, 8]),
                self.choice(offsets),
                self.time(),
            )
            for _ in range(30)
        ]
        return [*rows, *rows[:4], ("idle", 8, 0, self.time())]

    def schema_files(self):
        files = [
            ("empty.avsc", ""),
            ("list.avsc", "[1]"),
            ("untyped.avsc", '{"fields": [{}]}'),
        ]
        for name, types in SCHEMA_TYPES.items():
            fields = [
                {"name": field, "type": avro_type} for field, avro_type in types.items()
            ]
            files.append(
                (f"{name}.avsc", json.dumps({"type": "record", "fields": fields}))
            )
        return files

    def events(self):
        # The first timestamp falls in the North American daylight saving time gap.
        timestamps = [
            datetime(2025, 3, 9, 2, 30, 0, 1),
            datetime(1500, 1, 1),
            datetime(1969, 12, 31),
        ]
        values = [
            float("nan"),
            float("inf"),
            -float("inf"),
            0.1,
            5e-324,
            1.2345678901234567e300,
        ]
        column_values = [timestamps, range(25), TEXTS[:2], values, ['{"k": 1}', *TEXTS]]
        rows = [
            (self.randrange(2), *map(self.maybe, column_values)) for _ in range(150)
        ]
        return rows + rows[:10]
