"""Reference implementations that compute each job's expected output row by row, without Spark."""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support.json_model import (
    EMPLOYEE_FIELDS,
    PROFILE_FIELDS,
    TIMESHEET_FIELDS,
    decode,
    matches_type,
    is_number,
    parse_json_object,
    schema_columns,
)

Employee = namedtuple("Employee", EMPLOYEE_FIELDS)
INTEGER_FIELDS = ("salary", "age", "bonus", "ts")
LEAVER_FIELDS = {"emp_id": "string", "reason": "string"}
SECOND_WEEK_START = datetime(2025, 3, 10, tzinfo=UTC)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def spark_sort_key(*values):
    """Return a sort key that orders nulls first and NaN last, as Spark does."""
    return [
        (
            (0,)
            if v is None
            else (2,) if isinstance(v, float) and math.isnan(v) else (1, v)
        )
        for v in values
    ]


def drop_nulls(values):
    return [value for value in values if value is not None]


def size(payload):
    return None if payload is None else len(payload)


class TargetTableModel:
    """In-memory target table, keyed on its first column and updated one record at a time."""

    def __init__(self, rows=()):
        self.by_id = group_by_key(rows, lambda row: row[0])

    def matches(self, emp_id):
        return [] if emp_id is None else self.by_id.get(emp_id, [])

    def upsert(self, records, update=lambda existing, record: record):
        for record in records:
            if matched_rows := self.matches(record[0]):
                matched_rows[:] = [update(row, record) for row in matched_rows]
            else:
                self.by_id[record[0]].append(record)
        return self

    def merge_as_delivered(self, records):
        groups = group_by_key(records, lambda record: record[0])
        if any(
            len(group) > 1 and self.matches(emp_id) for emp_id, group in groups.items()
        ):
            return False
        for emp_id, group in groups.items():
            if self.matches(emp_id):
                self.upsert(group)
            else:
                self.by_id[emp_id] += group
        return True

    @property
    def rows(self):
        return [row for group in self.by_id.values() for row in group]

    @property
    def keyless(self):
        return len(self.by_id.get(None, []))

    @property
    def salary_total(self):
        return sum(drop_nulls(row.salary for row in self.rows))


class FeedModel:
    """Reference model with one method per deterministic job, named after that job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def log(self, name):
        messages = self.table(name)
        for m in messages:
            m.id = m.partition_id, m.msg_offset
            m.members = parse_json_object(m.msg_value)
            m.record = Employee(**decode(m.msg_value, EMPLOYEE_FIELDS))
        return sorted(messages, key=lambda m: (m.msg_time, *m.id))

    @cached_property
    def messages(self):
        return self.log("employee_messages")

    @cached_property
    def hr_messages(self):
        return self.log("hr_messages")

    @cached_property
    def records(self):
        return [m.record for m in self.messages]

    @cached_property
    def keyed(self):
        return [m for m in self.messages if m.record.emp_id is not None]

    @cached_property
    def by_employee(self):
        return group_by_key(self.keyed, lambda m: m.record.emp_id)

    @cached_property
    def by_day(self):
        return group_by_key(self.messages, lambda m: m.msg_time.date())

    @cached_property
    def employees(self):
        return [Employee(**vars(row)) for row in self.table("employees")]

    @cached_property
    def extract(self):
        return [Employee(**vars(row)) for row in self.table("employee_extract")]

    @cached_property
    def changes(self):
        changes = sorted(
            self.table("staged_changes"), key=lambda c: (c.batch_id, c.change_id)
        )
        for change in changes:
            change.record = Employee(
                *(getattr(change, name) for name in EMPLOYEE_FIELDS)
            )
        return changes

    @cached_property
    def batches(self):
        batches = group_by_key(self.changes, lambda change: change.batch_id)
        return {
            batch_id: [c.record for c in batch] for batch_id, batch in batches.items()
        }

    @cached_property
    def commits(self):
        return sorted(
            self.table("offset_commits"), key=lambda c: (c.committed_at, c.next_offset)
        )

    @cached_property
    def positions(self):
        return {(c.consumer_group, c.partition_id): c.next_offset for c in self.commits}

    def topic(self, name, fields):
        messages = (m for m in self.hr_messages if m.topic == name)
        return [
            (m.id, SimpleNamespace(**decode(m.msg_value, fields))) for m in messages
        ]

    def stream_upsert_employees(self):
        return TargetTableModel(self.employees).upsert(self.records).rows

    def stream_upsert_crash_restart(self):
        return TargetTableModel().upsert(self.records).rows

    def stream_upsert_stop_resume(self):
        first_week_count = sum(m.msg_time < SECOND_WEEK_START for m in self.messages)
        target = TargetTableModel(self.employees)
        for run_no, records in enumerate(
            [self.records[:first_week_count], self.records[first_week_count:], []], 1
        ):
            target.upsert(records)
            yield run_no, len(records), len(
                target.rows
            ), target.keyless, target.salary_total

    def stream_from_latest(self):
        return (
            TargetTableModel()
            .upsert(m.record for m in self.messages if m.msg_time >= SECOND_WEEK_START)
            .rows
        )

    def stream_from_offsets(self):
        def get_start_offset(m):
            return self.positions.get(("spark-consumer", m.partition_id), m.msg_offset)

        unread = (
            m.record for m in self.messages if m.msg_offset >= get_start_offset(m)
        )
        return TargetTableModel(self.employees).upsert(unread).rows

    def stream_schema_upgrade(self):
        def get_job_title(m):
            title = decode(m.msg_value, {"job_title": "string"})["job_title"]
            return title if m.msg_time >= SECOND_WEEK_START else None

        target = TargetTableModel((*row, None) for row in self.employees)
        return target.upsert((*m.record, get_job_title(m)) for m in self.messages).rows

    def stream_merge_fail_stop(self):
        target = TargetTableModel(self.employees)
        failures = (
            i
            for i, batch in self.batches.items()
            if not target.merge_as_delivered(batch)
        )
        failed_batch_id = next(failures, None)
        return [(*row, failed_batch_id) for row in target.rows]

    def logged_events(self):
        target = TargetTableModel(self.employees)
        batch_events = []
        final_event = ("end", None, None)
        for batch_id, batch in self.batches.items():
            if not target.merge_as_delivered(batch):
                final_event = "failure", batch_id, len(batch)
                break
            batch_events.append(("batch", batch_id, len(batch)))
        for run_no, run_events in enumerate([batch_events, []], 1):
            for entry_no, entry in enumerate(
                [("start", None, None), *run_events, final_event], 1
            ):
                yield run_no, entry_no, "employee-upsert", *entry

    def daily_batch_counts(self):
        target = TargetTableModel(self.employees)
        for day, messages in self.by_day.items():
            updated = sum(
                len(target.matches(i)) for i in {m.record.emp_id for m in messages}
            )
            count_before = len(target.rows)
            target.upsert(m.record for m in messages)
            yield day, len(messages), len(target.rows) - count_before, updated

    def stream_commit_offsets(self):
        for partition, messages in group_by_key(
            self.messages, lambda m: m.partition_id
        ).items():
            yield "spark-consumer", partition, max(m.msg_offset for m in messages) + 1

    def stream_upsert_stale_guard(self):
        def keep_latest(existing, record):
            return (
                record
                if spark_sort_key(record.ts) >= spark_sort_key(existing.ts)
                else existing
            )

        return (
            TargetTableModel(self.employees)
            .upsert((m.record for m in self.keyed), keep_latest)
            .rows
        )

    def stream_upsert_tombstones(self):
        target = TargetTableModel(self.employees)
        for m in self.messages:
            if m.msg_value is None and m.msg_key is not None:
                target.by_id.pop(
                    m.msg_key.decode("utf-8", errors="surrogateescape"), None
                )
            elif m.record.emp_id is not None:
                target.upsert([m.record])
        return target.rows

    def stream_upsert_required_fields(self):
        return (
            TargetTableModel(self.employees)
            .upsert(r for r in self.records if None not in r)
            .rows
        )

    def mistyped(self, m):
        non_null_fields = [
            name for name in INTEGER_FIELDS if (m.members or {}).get(name) is not None
        ]
        return [name for name in non_null_fields if getattr(m.record, name) is None]

    def stream_quarantine_messages(self):
        for m in self.messages:
            checks = {
                "tombstone": m.msg_value is None,
                "empty": m.msg_value == b"",
                "unreadable": m.members is None,
                "mistyped": self.mistyped(m),
                "no_key": m.record.emp_id is None,
            }
            if reasons := [reason for reason, applies in checks.items() if applies]:
                yield *m.id, reasons[0], size(m.msg_value)

    def requeue_quarantined_messages(self):
        recovered = group_by_key(self.recover_mistyped_numbers(), lambda row: row[:2])
        records = []
        for m in self.keyed:
            repairs = {name: value for *_, name, _, value in recovered.get(m.id, [])}
            if None not in repairs.values():
                records.append((*m.record._replace(**repairs), bool(repairs)))
        return (
            TargetTableModel((*row, False) for row in self.employees)
            .upsert(records)
            .rows
        )

    def stream_topics_into_one_table(self):
        def get_latest_by_employee(topic, fields):
            messages = (m for m in self.hr_messages if m.topic == topic)
            return {
                m.record.emp_id: decode(m.msg_value, fields) | vars(m) for m in messages
            }

        profiles = get_latest_by_employee("profiles", PROFILE_FIELDS)
        leavers = get_latest_by_employee("leavers", LEAVER_FIELDS)
        records = {record.emp_id: record[1:] for record in self.records}
        for emp_id in drop_nulls({*records, *profiles, *leavers}):
            profile = profiles.get(emp_id, {})
            leaver = leavers.get(emp_id, {})
            profile_values = map(profile.get, ["active", "fte", "hired_on"])
            city = (profile.get("address") or {}).get("city")
            leaver_values = map(leaver.get, ["reason", "msg_time"])
            yield emp_id, *records.get(
                emp_id, [None] * 7
            ), *profile_values, city, *leaver_values

    def stream_employee_versions(self):
        for messages in self.by_employee.values():
            versions = [
                next(run) for _, run in groupby(messages, lambda m: m.record[:-1])
            ]
            end_times = [*(m.msg_time for m in versions[1:]), None]
            for version_no, (m, valid_to) in enumerate(zip(versions, end_times), 1):
                yield *m.record, version_no, m.msg_time, valid_to, valid_to is None

    def enrich_timesheets_as_of(self):
        employees_by_id = {row.emp_id: row for row in self.repair_employee_table()}
        for emp_id, work_date, clock_in, minutes in self.stream_upsert_timesheets():
            candidates = [(Employee(*[None] * 8), "none")]
            candidates += (
                [(employees_by_id[emp_id], "table")]
                if emp_id in employees_by_id
                else []
            )
            messages = self.by_employee.get(emp_id, []) if clock_in else []
            candidates += [
                (m.record, "topic") for m in messages if m.msg_time <= clock_in
            ]
            row, source = candidates[-1]
            yield emp_id, work_date, clock_in, minutes, row.department, row.state, row.salary, source

    def erase_requested_employees(self):
        def is_erasure_request(m):
            has_erasure_reason = (
                decode(m.msg_value, LEAVER_FIELDS)["reason"] == "erasure request"
            )
            return (
                m.topic == "leavers"
                and has_erasure_reason
                and m.record.emp_id is not None
            )

        def resolve_emp_id(m):
            key = (
                None
                if m.msg_key is None
                else m.msg_key.decode(errors="surrogateescape")
            )
            return m.record.emp_id if m.record.emp_id in requests else key

        requests = group_by_key(
            filter(is_erasure_request, self.hr_messages), lambda m: m.record.emp_id
        )
        table_counts = [
            Counter(row.emp_id for row in self.employees),
            Counter(map(resolve_emp_id, self.messages)),
            Counter(
                resolve_emp_id(m) for m in self.hr_messages if not is_erasure_request(m)
            ),
        ]
        return [
            (i, first.msg_time, *(counts[i] for counts in table_counts))
            for i, (first, *_) in requests.items()
        ]

    def stream_upsert_nested_profiles(self):
        latest_profiles = {
            p.emp_id: p
            for _, p in self.topic("profiles", PROFILE_FIELDS)
            if p.emp_id is not None
        }
        for p in latest_profiles.values():
            address = p.address or {}
            location = address.get("city"), (address.get("geo") or {}).get("lat")
            skill_summary = size(p.skills), p.skills[0] if p.skills else None
            allowance_total = (
                None if p.allowances is None else sum(drop_nulls(p.allowances.values()))
            )
            yield p.emp_id, p.active, p.updated_at, *location, *skill_summary, allowance_total

    def stream_upsert_timesheets(self):
        timesheets = [row[2:] for row in self.decode_logical_times()]
        return {
            timesheet[:2]: timesheet
            for timesheet in timesheets
            if None not in timesheet[:2]
        }.values()

    def stream_two_topics_two_tables(self):
        profiles = [(p.emp_id,) for _, p in self.topic("profiles", PROFILE_FIELDS)]
        streams = [
            ("employees", self.employees, self.records),
            ("profiles", [], profiles),
        ]
        for name, initial_rows, records in streams:
            target = TargetTableModel(initial_rows).upsert(records)
            yield name, len(records), len(target.rows), len(
                drop_nulls(target.by_id)
            ), target.keyless

    def stream_latest_state(self):
        for messages in self.by_employee.values():
            latest = max(reversed(messages), key=lambda m: spark_sort_key(m.record.ts))
            yield *latest.record, *latest.id

    def stream_drop_retries(self):
        seen = set()
        for m in self.messages:
            if m.msg_value is None or (m.msg_key, m.msg_value) not in seen:
                seen.add((m.msg_key, m.msg_value))
                yield *m.id, m.msg_time, size(m.msg_value)

    def stream_department_totals(self):
        latest_records = [messages[-1].record for messages in self.by_employee.values()]
        for group_key, rows in group_by_key(
            latest_records, lambda r: (r.department, r.state)
        ).items():
            pay_totals = sum(r.salary or 0 for r in rows), sum(
                r.bonus or 0 for r in rows
            )
            yield *group_key, len(rows), *pay_totals

    def stream_minute_load(self):
        by_minute = group_by_key(
            self.messages, lambda m: m.msg_time.replace(second=0, microsecond=0)
        )
        for minute, messages in by_minute.items():
            total_bytes = sum(len(m.msg_value or b"") for m in messages)
            yield minute, len(messages), total_bytes, len(messages) > 10_000

    def merge_upsert_extract(self):
        return TargetTableModel(self.employees).upsert(self.extract).rows

    def merge_change_feed(self):
        target = TargetTableModel(self.employees)
        for record in self.extract:
            if not target.matches(record.emp_id):
                yield "insert", *record
            for existing in target.matches(record.emp_id):
                if existing != record:
                    yield "update_before", *existing
                    yield "update_after", *record

    def latest_change_per_batch(self):
        for (_, emp_id), group in group_by_key(
            self.changes, lambda c: (c.batch_id, c.emp_id)
        ).items():
            deduplicated = group if emp_id is None else group[-1:]
            for change in deduplicated:
                yield change.change_id, change.batch_id, *change.record, len(
                    group
                ) - len(deduplicated)

    def merge_conflict_report(self):
        existing_ids = {row.emp_id for row in self.employees}
        for batch_id, batch in self.batches.items():
            for emp_id, group in group_by_key(
                batch, lambda record: record.emp_id
            ).items():
                if emp_id is not None and len(group) > 1:
                    outcome = (
                        "fails" if emp_id in existing_ids else "inserts_duplicates"
                    )
                    yield batch_id, emp_id, len(group), len(set(group)), outcome
                existing_ids.add(emp_id)

    def merge_batches_latest_wins(self):
        return (
            TargetTableModel(self.employees).upsert(c.record for c in self.changes).rows
        )

    def merge_replay_lost_checkpoint(self):
        return (
            TargetTableModel(self.employees)
            .upsert(c.record for c in self.changes * 2)
            .rows
        )

    def merge_row_counts(self):
        target = TargetTableModel(self.employees)
        for batch_id, batch in self.batches.items():
            latest_by_id = {record.emp_id: record for record in batch}
            changed_flags = [
                row != record
                for i, record in latest_by_id.items()
                for row in target.matches(i)
            ]
            count_before = len(target.rows)
            count_after = len(target.upsert(batch).rows)
            yield batch_id, len(batch), count_after - count_before, len(
                changed_flags
            ), sum(changed_flags), count_after

    def merge_batches_skip_failed(self):
        target = TargetTableModel(self.employees)
        for batch_id, batch in self.batches.items():
            status = "applied" if target.merge_as_delivered(batch) else "skipped"
            yield batch_id, status, len(batch), len(target.rows), target.salary_total

    def new_hires(self, records):
        excluded_ids = {None, *(row.emp_id for row in self.employees)}
        groups = group_by_key(records, lambda record: record.emp_id)
        return [
            group[0] for emp_id, group in groups.items() if emp_id not in excluded_ids
        ]

    def template_any_statement(self):
        yield from self.employees
        for hire in self.new_hires(self.records):
            name, department, state = (text and text.strip(" ") for text in hire[1:4])
            yield hire.emp_id, name, department, state and state.upper(), *hire[4:]

    def template_rows_affected(self):
        for (
            batch_id,
            record_count,
            inserted,
            updated,
            _,
            row_count,
        ) in self.merge_row_counts():
            yield "merge", batch_id, record_count, inserted, updated, 0, inserted + updated, row_count
        target, count_after_insert, remaining = (
            TargetTableModel(self.employees),
            len(self.employees),
            self.employees,
        )
        for batch_id, batch in self.batches.items():
            batch_size, ids, count_before = (
                len(batch),
                set(drop_nulls(r.emp_id for r in batch)),
                len(remaining),
            )
            count_after_insert, remaining = count_after_insert + batch_size, [
                row for row in remaining if row.emp_id not in ids
            ]
            deleted = count_before - len(remaining)
            matched = sum(bool(target.matches(r.emp_id)) for r in batch)
            yield "insert", batch_id, batch_size, batch_size, 0, 0, batch_size, count_after_insert
            yield "delete", batch_id, batch_size, 0, 0, deleted, deleted, len(remaining)
            yield "select", batch_id, batch_size, 0, 0, 0, matched, len(self.employees)

    def template_append_history(self):
        return self.employees + self.records

    def template_insert_only(self):
        return self.employees + self.new_hires(change.record for change in self.changes)

    def template_update_pay(self):
        extract_by_id = {record.emp_id: record for record in self.extract}
        for row in self.employees:
            new = extract_by_id.get(row.emp_id, row)
            same_pay = (new.salary, new.bonus) == (row.salary, row.bonus)
            yield (
                row
                if same_pay
                else row._replace(salary=new.salary, bonus=new.bonus, ts=new.ts)
            )

    def template_patch_upsert(self):
        def coalesce_fields(existing, record):
            return tuple(
                old if new is None else new for old, new in zip(existing, record)
            )

        return (
            TargetTableModel(self.employees)
            .upsert((m.record for m in self.keyed), coalesce_fields)
            .rows
        )

    def template_delete_leavers(self):
        leaver_ids = {
            leaver.emp_id for _, leaver in self.topic("leavers", EMPLOYEE_FIELDS)
        } - {None}
        return [row for row in self.employees if row.emp_id not in leaver_ids]

    def template_running_counts(self):
        for emp_id, messages in self.by_employee.items():
            salaries = drop_nulls(m.record.salary for m in messages) or [None]
            time_range = messages[0].msg_time, messages[-1].msg_time
            yield emp_id, len(messages), *time_range, min(salaries), max(salaries)

    def template_edit_between_batches(self):
        def preserve_pay(existing, record):
            return record._replace(salary=existing.salary, bonus=existing.bonus)

        target = TargetTableModel(self.employees)
        for index, batch in enumerate(self.batches.values()):
            for emp_id, group in group_by_key(
                batch, lambda record: record.emp_id
            ).items():
                records = group if emp_id is None else group[-1:]
                (
                    target.upsert(records)
                    if index < 4
                    else target.upsert(records, preserve_pay)
                )
        return target.rows

    def template_select_summary(self):
        for group_key, rows in group_by_key(
            self.changes, lambda c: (c.batch_id, c.department)
        ).items():
            ids = drop_nulls({c.emp_id for c in rows})
            salaries = drop_nulls(c.salary for c in rows)
            yield *group_key, len(rows), len(ids), sum(salaries) if salaries else None

    def create_employee_table(self):
        for index, (name, data_type) in enumerate(EMPLOYEE_FIELDS.items()):
            yield name, index + 1, data_type, len(
                drop_nulls(row[index] for row in self.employees)
            )

    def table_scan(self):
        return self.employees

    def table_row_count(self):
        return [(len(self.employees),)]

    def repair_employee_table(self):
        for emp_id, rows in TargetTableModel(self.employees).by_id.items():
            if emp_id is not None:
                yield max(rows, key=lambda row: spark_sort_key(row.ts, *row))

    def drop_and_rebuild_table(self):
        loaded = TargetTableModel(self.employees)
        rebuilt = TargetTableModel().upsert(self.records)
        yield "loaded", True, len(loaded.rows), loaded.salary_total
        yield "dropped", False, None, None
        yield "recreated", True, 0, 0
        yield "rebuilt", True, len(rebuilt.rows), rebuilt.salary_total

    def publish_consume_roundtrip(self):
        return self.extract

    def compact_topic_log(self):
        return [
            (*m.id, m.msg_time, size(m.msg_value))
            for *_, m in self.by_employee.values()
        ]

    def stream_replicate_events(self):
        for user_id, events in group_by_key(
            self.table("events"), lambda e: e.user_id
        ).items():
            latest = max(
                events,
                key=lambda e: spark_sort_key(
                    e.ts, e.event_id, e.event_type, e.value, e.props
                ),
            )
            if user_id is not None:
                yield user_id, latest.event_id, latest.ts, latest.event_type, latest.value, latest.props

    def decode_messages(self):
        return [(*m.id, *m.record) for m in self.messages]

    def decode_logical_times(self):
        return [
            (*msg_id, *vars(timesheet).values())
            for msg_id, timesheet in self.topic("timesheets", TIMESHEET_FIELDS)
        ]

    def decode_nested_profiles(self):
        for msg_id, p in self.topic("profiles", PROFILE_FIELDS):
            address = p.address or {}
            geo = address.get("geo") or {}
            scalars = (
                p.emp_id,
                p.badge,
                p.active,
                p.fte,
                p.rating,
                p.hired_on,
                p.updated_at,
            )
            location = (
                address.get("city"),
                address.get("postcode"),
                geo.get("lat"),
                geo.get("lon"),
            )
            yield *msg_id, *scalars, *location, size(p.skills), size(p.allowances)

    def decode_profile_collections(self):
        for msg_id, p in self.topic("profiles", PROFILE_FIELDS):
            for index, skill in enumerate(p.skills or []):
                yield *msg_id, "skills", str(index), p.emp_id, skill, None
            for name, amount in (p.allowances or {}).items():
                yield *msg_id, "allowances", name, p.emp_id, None, amount

    def convert_schema_files(self):
        for file in self.table("schema_files"):
            columns = schema_columns(file.schema_text)
            if columns is None:
                yield file.file_name, 0, None, None, None
            for ordinal, column in enumerate(columns or [], start=1):
                yield file.file_name, ordinal, *column

    def topic_schema_fit(self):
        def classify_field(payload, name, sql_type):
            if payload is None or payload.get(name) is None:
                return "unreadable" if payload is None else "absent"
            value = payload[name]
            type_matches = {
                "string": True,
                "int": matches_type(value, "int"),
                "bigint": matches_type(value, "bigint"),
                "boolean": type(value) is bool,
                "array": type(value) is list,
                **dict.fromkeys(["float", "double"], is_number(value)),
                **dict.fromkeys(["struct", "map"], type(value) is dict),
                **dict.fromkeys(["date", "timestamp"], type(value) in (int, str)),
            }
            return "fitting" if type_matches[sql_type.partition("<")[0]] else "mistyped"

        schema_texts = {
            file.file_name: file.schema_text for file in self.table("schema_files")
        }
        for topic, messages in group_by_key(
            self.messages + self.hr_messages, lambda m: m.topic
        ).items():
            for name, sql_type, _ in (
                schema_columns(schema_texts.get(f"{topic}.avsc", "")) or []
            ):
                counts = Counter(
                    classify_field(m.members, name, sql_type) for m in messages
                )
                yield topic, name, counts["unreadable"], counts["absent"], counts[
                    "fitting"
                ], counts["mistyped"]

    def infer_topic_schema(self):
        type_checks = {
            "null": lambda value: False,
            "int": lambda value: matches_type(value, "int"),
            "long": lambda value: matches_type(value, "bigint"),
            "double": is_number,
            "boolean": lambda value: type(value) is bool,
            "record": lambda value: type(value) is dict,
            "array": lambda value: type(value) is list,
            "string": lambda value: True,
        }
        for topic, messages in group_by_key(
            self.messages + self.hr_messages, lambda m: m.topic
        ).items():
            payloads = drop_nulls(m.members for m in messages)
            for name in {name for payload in payloads for name in payload}:
                values = drop_nulls(payload.get(name) for payload in payloads)
                avro_type = next(
                    type_name
                    for type_name, check in type_checks.items()
                    if all(map(check, values))
                )
                yield topic, name, avro_type, len(values) < len(payloads), len(values)

    def unknown_field_report(self):
        field_times = [
            (name, m.msg_time) for m in self.messages for name in m.members or {}
        ]
        for name, occurrences in group_by_key(
            field_times, lambda pair: pair[0]
        ).items():
            if name not in EMPLOYEE_FIELDS:
                lower_name = name.translate(
                    str.maketrans(ascii_uppercase, ascii_lowercase)
                )
                time_range = occurrences[0][1], occurrences[-1][1]
                yield name, len(occurrences), *time_range, (
                    lower_name if lower_name in EMPLOYEE_FIELDS else None
                )

    def recover_mistyped_numbers(self):
        def coerce_to_int(value):
            if (
                isinstance(value, str)
                and value.isascii()
                and value.removeprefix("-").isdigit()
            ):
                return int(value)
            return (
                int(value)
                if isinstance(value, Decimal) and value == int(value)
                else None
            )

        for m in self.messages:
            for name in self.mistyped(m):
                number = coerce_to_int(m.members[name])
                yield *m.id, name, m.record.emp_id, (
                    number if matches_type(number, EMPLOYEE_FIELDS[name]) else None
                )

    def partition_load_report(self):
        all_messages = self.messages + self.hr_messages
        topic_counts = Counter(m.topic for m in all_messages)
        for topic_partition, messages in group_by_key(
            all_messages, lambda m: (m.topic, m.partition_id)
        ).items():
            offsets = [m.msg_offset for m in messages]
            count = len(messages)
            values = drop_nulls(m.msg_value for m in messages)
            null_counts = sum(m.msg_key is None for m in messages), count - len(values)
            load_metrics = (
                sum(map(len, values)),
                count / topic_counts[topic_partition[0]],
            )
            yield *topic_partition, min(offsets), max(
                offsets
            ), count, *null_counts, *load_metrics

    def plan_trigger_batches(self, limit=10_000):
        groups = group_by_key(
            enumerate(self.messages), lambda p: (p[0] // limit, p[1].partition_id)
        )
        for batch_partition, indexed_messages in groups.items():
            offsets = [m.msg_offset for _, m in indexed_messages]
            yield *batch_partition, min(offsets), max(offsets), len(offsets)

    def offset_gap_report(self):
        for previous, current in pairwise(sorted(self.messages, key=lambda m: m.id)):
            missing = range(previous.msg_offset + 1, current.msg_offset)
            if previous.partition_id == current.partition_id and missing:
                yield previous.partition_id, missing[0], missing[-1], len(
                    missing
                ), current.msg_time

    def consumer_lag(self):
        partitions = group_by_key(self.messages, lambda m: m.partition_id)
        group_partitions = {
            (group, p) for group, _ in self.positions for p in partitions
        }
        for group_partition in group_partitions | set(self.positions):
            committed_offset = self.positions.get(group_partition)
            messages = partitions.get(group_partition[1], [])
            unread_times = [
                m.msg_time
                for m in messages
                if committed_offset is None or m.msg_offset >= committed_offset
            ]
            yield *group_partition, committed_offset, len(unread_times), min(
                unread_times, default=None
            )

    def consumer_rewind_report(self):
        grouped_commits = group_by_key(
            self.commits, lambda c: (c.consumer_group, c.partition_id)
        )
        for group_partition, commits in grouped_commits.items():
            offsets_by_time = {c.committed_at: c.next_offset for c in commits}
            for (_, previous_offset), (committed_at, offset) in pairwise(
                offsets_by_time.items()
            ):
                if offset < previous_offset:
                    yield *group_partition, committed_at, previous_offset, offset

    def split_key_report(self):
        for emp_id, messages in self.by_employee.items():
            partitions = {m.partition_id for m in messages}
            latest_partitions = {
                m.partition_id for m in messages if m.msg_time == messages[-1].msg_time
            }
            if len(partitions) > 1:
                null_key_count = sum(m.msg_key is None for m in messages)
                yield emp_id, len(messages), len(partitions), null_key_count, len(
                    latest_partitions
                ) > 1

    def stale_overwrite_report(self):
        target = TargetTableModel(self.employees)
        for emp_id, messages in self.by_employee.items():
            max_ts = max(
                drop_nulls(row.ts for row in target.matches(emp_id)), default=None
            )
            for m in messages:
                if None not in (max_ts, m.record.ts) and m.record.ts < max_ts:
                    yield *m.id, emp_id, m.record.ts, max_ts
                max_ts = max(drop_nulls([max_ts, m.record.ts]), default=None)

    def field_change_report(self):
        def classify_change(old, new):
            if old == new:
                return "same"
            return "filled" if old is None else "wiped" if new is None else "changed"

        pairs = [
            pair
            for messages in self.by_employee.values()
            for pair in pairwise(messages)
        ]
        for name in Employee._fields[1:]:
            counts = Counter(
                classify_change(*(getattr(m.record, name) for m in pair))
                for pair in pairs
            )
            yield name, counts["same"], counts["filled"], counts["changed"], counts[
                "wiped"
            ]

    def reconcile_table_with_topic(self):
        target = TargetTableModel(self.employees)
        for emp_id, messages in self.by_employee.items():
            matched_rows = target.matches(emp_id)
            mismatch_count = sum(row != messages[-1].record for row in matched_rows)
            if mismatch_count or not matched_rows:
                status = "differs" if matched_rows else "missing"
                yield emp_id, status, *messages[-1].id, len(
                    matched_rows
                ), mismatch_count

    def duplicate_key_report(self):
        for emp_id, rows in TargetTableModel(self.employees).by_id.items():
            if emp_id is not None and len(rows) > 1:
                timestamps = drop_nulls(row.ts for row in rows) or [None]
                yield emp_id, len(rows), len(set(rows)), min(timestamps), max(
                    timestamps
                )

    def value_domain_report(self):
        rules = {
            "department": lambda value: value in ("IT", "HR", "Sales", "Marketing"),
            "state": lambda value: value in ("CA", "NY", "TX", "FL", "IL", "RJ"),
            "salary": lambda value: 10_000 <= value <= 150_000,
            "age": lambda value: 18 <= value <= 60,
            "bonus": lambda value: 0 <= value <= 100_000,
        }
        for name, is_valid in rules.items():
            values = drop_nulls(getattr(row, name) for row in self.employees)
            valid_count = sum(map(is_valid, values))
            yield name, len(self.employees) - len(values), valid_count, len(
                values
            ) - valid_count
