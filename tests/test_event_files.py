"""Tests for parsing, compacting and profiling JSON event files. The corrupt files are synthetic test data."""

import gzip
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from shoplake.layouts import EVENT_JSON_FIELDS
from shoplake.plans.event_ingest import (
    QUARANTINE,
    clickstream_compaction,
    compact_events,
    events_json_ingest,
    run_event_ingest,
)
from shoplake.plans.sessions import run_sessions_job
from shoplake.reports.deliveries import events_json_schema
from shoplake.sources.event_files import read_contents, read_events, split_records
from shoplake.streaming.events import start_landing
from shoplake.streaming.runner import CATCH_UP, await_all
from shoplake.streaming.sources import event_stream
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    get_physical_plan,
    read_time,
    rows_of,
    run_sql,
    write_files,
    write_raw_zone,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def parse_first_json_object(text: str) -> tuple[dict | None, str]:
    """Return the first JSON object and the remaining text, trying each prefix that ends in a closing brace."""
    for end in (
        index + 1
        for index, character in enumerate(text)
        if character == "}" and text[0] == "{"
    ):
        try:
            return json.loads(text[:end], parse_constant=int), text[end:]
        except ValueError:
            continue
    return None, ""


def read_event_records(raw_dir: str) -> Iterator[tuple[str, int, dict | None]]:
    for path, content in sorted(run_sql(raw_dir, "SELECT * FROM event_files")):
        record_no = 0
        for line in content.split("\n"):
            while line.strip():
                fields, line = parse_first_json_object(line.strip())
                record_no += 1
                yield path, record_no, fields


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_ingest_reads_every_record(spark, raw_dir):
    expected = [
        (
            path,
            record_no,
            *(as_text((fields or {}).get(name)) for name in EVENT_JSON_FIELDS),
            fields is None,
        )
        for path, record_no, fields in read_event_records(raw_dir)
    ]
    assert_same_rows(events_json_ingest(spark, raw_dir), expected)


def test_compaction_keeps_first_occurrence_and_partitions_by_event_date(spark, raw_dir):
    first_by_event_id = {}
    events_by_day = defaultdict(list)
    for path, _, fields in read_event_records(raw_dir):
        if fields and fields.get("event_id") is not None:
            first_by_event_id.setdefault(
                as_text(fields["event_id"]),
                (path, read_time(as_text(fields.get("timestamp")))),
            )
    for path, event_time in first_by_event_id.values():
        events_by_day[event_time and event_time.date()].append((path, event_time))
    expected = []
    for day, events in events_by_day.items():
        paths, event_times = zip(*events)
        expected.append(
            (
                day,
                len(events),
                len(set(paths)),
                day and min(event_times),
                day and max(event_times),
            )
        )
    assert_same_rows(clickstream_compaction(spark, raw_dir), expected)


def test_schema_lists_every_field_and_type(spark, raw_dir):
    records = [
        (path, fields)
        for path, _, fields in read_event_records(raw_dir)
        if fields is not None
    ]
    field_type_counts = defaultdict(Counter)
    for path, fields in records:
        for name, value in fields.items():
            field_type_counts[name, JSON_TYPES.get(type(value), "null")][path] += 1
    expected = []
    for (name, json_type), path_counts in field_type_counts.items():
        matches_schema = name in EVENT_JSON_FIELDS and json_type in ("string", "null")
        expected.append(
            (
                name,
                json_type,
                path_counts.total(),
                path_counts.total() / len(records),
                len(path_counts),
                min(path_counts),
                matches_schema,
            )
        )
    assert_same_rows(events_json_schema(spark, raw_dir), expected)


def test_newline_delimited_and_concatenated_json_parse_identically(spark, tmp_path):
    objects = [
        '{"event_id": "a", "referrer": "x}{y"}',
        '{"more": {"event_id": "no"}, "user_id": 7}',
        "{}",
    ]
    raw_dir = write_raw_zone(
        tmp_path,
        event_files=[("apart", "\n".join(objects)), ("joined", "".join(objects))],
    )
    events = events_json_ingest(spark, raw_dir).select(
        "record_no", "event_id", "user_id", "referrer"
    )
    assert_same_rows(
        events,
        2 * [(1, "a", None, "x}{y"), (2, None, "7", None), (3, None, None, None)],
    )


def test_ingest_reads_partitioned_gzip_files_and_quarantines_corrupt_records(
    spark, tmp_path
):
    text = '{"event_id": "a"}{"event_id": "b"}{"event_id": "cut\nnot json\n'
    write_files(
        tmp_path / "raw",
        {"2026/03/01/07/one.json.gz": text, "2026/03/02/00/two.json.gz": ""},
    )
    table = run_event_ingest(spark, f"{tmp_path}/raw", f"{tmp_path}/events")
    assert rows_of(table.read().select("record_no", "event_id")) == [(1, "a"), (2, "b")]
    corrupt_rows = rows_of(table.read(QUARANTINE))
    assert [row[1:] for row in corrupt_rows] == [
        (3, '{"event_id": "cut'),
        (4, "not json"),
    ]
    assert all(row[0].endswith("2026/03/01/07/one.json.gz") for row in corrupt_rows)


def test_sessions_job_and_stream_read_every_source_record(spark, zones, tmp_path):
    write_files(
        tmp_path / "raw", dict(run_sql(zones["sample"], "SELECT * FROM event_files"))
    )
    event_ids = [
        (as_text((fields or {}).get("event_id")),)
        for _, _, fields in read_event_records(zones["sample"])
    ]
    metrics = run_sessions_job(spark, f"{tmp_path}/raw", f"{tmp_path}/sessions")
    assert (metrics["raw_events"], metrics["deduplicated_events"]) == (
        len(event_ids),
        len(set(event_ids)),
    )
    await_all(
        start_landing(
            event_stream(spark, f"{tmp_path}/raw"), f"{tmp_path}/landed", CATCH_UP
        )
    )
    assert_same_rows(
        read_events(spark, f"{tmp_path}/landed").select("event_id"), event_ids
    )


def test_concatenated_json_parsing_preserves_landed_at_without_python_udfs(
    spark, tmp_path
):
    text = '{"event_id": "a", "landed_at": "2026-03-01T07:00:00Z"} {"event_id": "b", "landed_at": "2026-03-02"}\r\n'
    write_files(tmp_path, {"2026/03/01/07/one.json.gz": text})
    events = read_events(spark, str(tmp_path))
    assert rows_of(events.select("event_id", "landed_at")) == [
        ("a", at("2026-03-01 07:00")),
        ("b", at("2026-03-02")),
    ]
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(events)
        + get_physical_plan(split_records(read_contents(spark, str(tmp_path)))),
    )


def test_parsing_preserves_raw_values_and_json_types(spark, tmp_path):
    nested_object = '{"a":' * 150 + "1" + "}" * 150
    long_array = "[" + '"]\\"", ' * 50_000 + "0]"
    values = [
        "1.50",
        "1e400",
        "-12345678901234567890.5",
        '{"k": 1,"k":"}"}',
        nested_object,
        "[ 1,2 ]",
        long_array,
        "true",
    ]
    content = "".join(
        f'{{ "user\\u005fid" : {value} , "device": null}}' for value in values
    )
    raw_dir = write_raw_zone(
        tmp_path, event_files=[("file", content + '{"user_id": 01}{"user_id": 2}')]
    )
    events = rows_of(
        events_json_ingest(spark, raw_dir).select(
            "record_no", "user_id", "device", "is_corrupt"
        )
    )
    assert events == [
        (record_no, value, None, value is None)
        for record_no, value in enumerate([*values, None], 1)
    ]
    type_shares = rows_of(
        events_json_schema(spark, raw_dir)
        .filter("field_name = 'user_id'")
        .select("json_type", "share")
    )
    assert type_shares == [
        ("array", 2 / 8),
        ("boolean", 1 / 8),
        ("number", 3 / 8),
        ("object", 2 / 8),
    ]


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, tmp_path):
    def make_event(index: int) -> str:
        return json.dumps(
            {"event_id": f"e{index}", "timestamp": f"2026-03-0{index % 2 + 1}T10:00:00"}
        )

    def compact():
        return compact_events(
            read_contents(spark, f"{tmp_path}/raw"), f"{tmp_path}/events"
        )

    write_files(
        tmp_path / "raw",
        {f"2026/03/09/00/{index}.json.gz": make_event(index) for index in range(20)},
    )
    assert len(data_files(compact())) == 2
    assert compact().read().count() == 20

    write_files(
        tmp_path / "raw", {"2026/03/10/00/more.json.gz": make_event(3) + make_event(20)}
    )
    assert compact().read().count() == 21
    assert gzip.decompress(
        (tmp_path / "raw/2026/03/09/00/3.json.gz").read_bytes()
    ).decode() == make_event(3)
