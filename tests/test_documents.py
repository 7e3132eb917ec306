"""Tests for feed file ingestion, using Python's JSON parser as the reference."""

import hashlib
import json
import os
import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import documents
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tallyhouse.plans.staging import stage_feed_records
from tallyhouse.runtime import materialize
from tallyhouse.sources import archive as archives
from tallyhouse.sources import walk
from tallyhouse.sources.archive import ArchiveInbox
from tallyhouse.sources.inbox import FolderInbox
from tests.support import (
    BYTE_ORDER_MARK,
    NOW,
    write_feed_file,
    generate_typos,
    create_snapshot,
    values,
)

# Synthetic documents, most of them deliberately malformed.
EDGE_CASE_DOCUMENTS = [
    '{"period": 202601, "records": [{"actual": 12345678.90, "target": -0.0, "status": 1E3}]}',
    '{"records": [{"actual" :\r\n 123456789012345678901234567890.10, "period": null}, {}, {}]}',
    BYTE_ORDER_MARK
    + '{"metrics": [{"period": "", "status": true}], "period": "2026-02"}\n',
    r'{"records": [{"employeeName": "\"actual\": 5 \\", "department": "ก\/\n", "x": 1.0}]}',
    '{"records": [{"actual": {"value":1}, "target": [1,"a"]}]}',
    '{"records": [{"actual": 1, "actual": 2}]}',
    '{"records": null, "metrics": [{"actual": 1}]}',
    '{"records": "[]", "metrics": [{"actual": 2}]}',
    '{"records": [{"actual": 9}, 1], "metrics": [{"actual": 3}]}',
    '{"records": [], "metrics": [{"actual": 4}]}',
    '{"records": [{"actual": 5}], "metrics": 7}',
    '{"records": [{"actual": 1}, null]}',
    '{"records": {"actual": 1}}',
    '{"Records": [{"actual": 1}]}',
    '[{"records": [{"actual": 1}]}]',
    '{"records": [{"actual": 1}]} trailing',
    '{"records": [{"actual": 1}]}}',
    '{"records": [{"actual": 1}]}{"records": []}',
    '{"records": [{"actual": 1}]}, "more": 1',
    '{"records": [{"actual": 1}]}, {}',
    '{"records": [{"actual": 1}]}]',
    '{"records": [{"actual": 1}]}]}',
    '{"records": [{"actual": 1}]}], "more": [1',
    r'{"period": "\q", "records": [{"actual": 1}]}',
    '{"period": "a\nb", "records": [{"actual": 1}]}',
    '{"records": [{"actual": 1},]}',
    '{"records": [{"actual": 01}]}',
    '{"records": [{"actual": 1.}]}',
    '{"records": [{"actual": NaN}], "metrics": [{"actual": 1}]}',
    "{'records': [{'actual': 1}]}",
    '{"records": [{"actual": 1}, {"actual": ',
    "null",
    "",
]


def split_json_container(container: str) -> list[str]:
    """Split a valid JSON array into raw elements, or an object into alternating keys and values."""
    parts, depth, start = [], 0, 1
    for token in re.finditer(r'"(?:[^"\\]|\\.)*"|[][{},:]', container):
        depth += (token[0] in "[{") - (token[0] in "]}")
        if depth == 0 or (depth == 1 and token[0] in ",:"):
            parts.append(container[start : token.start()].strip())
            start = token.end()
    return [part for part in parts if part]


def parse_expected_staging_rows(files: list[dict]) -> set[tuple]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_fields(text: str) -> dict[str, str]:
        parts = split_json_container(text)
        return dict(zip(map(json.loads, parts[::2]), parts[1::2], strict=True))

    def get_field(fields: dict[str, str], name: str) -> str | None:
        text = fields.get(name, "null")
        return json.loads(text) if text[0] in '"n' else text

    def parse_document(content: str) -> tuple[dict, list[dict]]:
        if isinstance(json.loads(content, parse_constant=reject_constant), dict):
            document = parse_fields(content.strip())
            for array in document.get("records", "0"), document.get("metrics", "0"):
                if array[0] == "[" and all(
                    part[0] == "{" for part in split_json_container(array)
                ):
                    return document, list(
                        map(parse_fields, split_json_container(array))
                    )
        raise ValueError("no records")

    staged_rows, seen_contents = set(), set()
    for file in sorted(files, key=lambda file: file["file_path"]):
        path, content = file["file_path"], file["content"]
        if (
            not (path.startswith("employee/") and path.endswith(".json"))
            or content in seen_contents
        ):
            continue
        seen_contents.add(content)
        try:
            document, records = parse_document(content.removeprefix(BYTE_ORDER_MARK))
        except ValueError:
            continue
        for line_no, record in enumerate(records, 1):
            period, *field_values = [
                get_field(record, name)
                for name in ["period", *EMPLOYEE_FEED.members.values()]
            ]
            month_text = get_field(document, "period") if period is None else period
            staged_rows.add((path, line_no, month_text, *field_values))
    return staged_rows


def write_feed_archive(spark, folder, contents: dict[str, str]) -> list[dict]:
    files = [
        {"file_path": path, "modified_at": NOW, "content": c}
        for path, c in contents.items()
    ]
    create_snapshot(spark, folder, {"feed_files": files})
    return files


def test_edge_case_documents_are_staged_verbatim_or_skipped(spark, tmp_path):
    contents = {
        f"employee/{n}.json": text for n, text in enumerate(EDGE_CASE_DOCUMENTS * 2)
    }
    expected = parse_expected_staging_rows(
        write_feed_archive(spark, tmp_path, contents)
    )
    staged_rows = values(stage_feed_records(spark, str(tmp_path)))
    assert set(staged_rows) == expected
    assert len(staged_rows) == len(expected) == 12


def test_preserves_raw_text_for_nested_values_and_escaped_keys(spark, tmp_path):
    raw_json = r"""{"records": [
        {"actual":{"actual":5}, "target":[12345678.90, 1.50]},
        {"\u0061ctual":12345678.90, "target": { "a" : ["]\"", 1E3 ] }},
        {"actual": "\ud83d half a pair", "target": false}]}"""
    write_feed_archive(
        spark,
        tmp_path,
        {"employee/a.json": raw_json, "employee/deep.json": "[" * 100_000},
    )
    staged_df = stage_feed_records(spark, str(tmp_path))
    assert values(staged_df, "line_no", "actual_text", "target_text") == [
        (1, '{"actual":5}', "[12345678.90, 1.50]"),
        (2, "12345678.90", r'{ "a" : ["]\"", 1E3 ] }'),
        (3, "? half a pair", "false"),
    ]


def test_fuzzed_documents_are_staged_verbatim_or_skipped(spark, tmp_path):
    fuzzed_documents = generate_typos(EDGE_CASE_DOCUMENTS, '{}[]",:\\ \n01.-eu', 20_000)
    contents = {f"employee/{n}.json": text for n, text in enumerate(fuzzed_documents)}
    expected = parse_expected_staging_rows(
        write_feed_archive(spark, tmp_path, contents)
    )
    assert set(values(stage_feed_records(spark, str(tmp_path)))) == expected
    assert len(expected) > 500


def test_sample_files_are_staged_verbatim(spark, data_root):
    folder = data_root / "sf0.001"
    expected = parse_expected_staging_rows(
        pq.read_table(folder / "feed_files.parquet").to_pylist()
    )
    staged_rows = values(stage_feed_records(spark, str(folder)))
    assert set(staged_rows) == expected
    assert len(staged_rows) == len(expected)


def test_folder_inbox_lists_json_files_with_content_hashes(spark, tmp_path):
    root = tmp_path / "in box+"
    feed_path = root / "employee" / "site 1" / "a+b%20 202601.json"
    write_feed_file(feed_path, "2026-01", [], day=4)
    write_feed_file(root / "employee" / "202602.json.tmp", "2026-02", [])
    (root / "employee" / "empty +%.json").touch()
    os.utime(
        root / "employee" / "empty +%.json",
        (datetime(2026, 9, 5, tzinfo=UTC).timestamp(),) * 2,
    )
    inbox = FolderInbox(spark, str(root))

    metadata_df = documents.examine_files(inbox.files("employee"))
    assert values(metadata_df, "file_path", "modified_at", "file_hash") == [
        ("employee/empty +%.json", datetime(2026, 9, 5), hashlib.sha256().hexdigest()),
        (
            "employee/site 1/a+b%20 202601.json",
            datetime(2026, 9, 4),
            hashlib.sha256(feed_path.read_bytes()).hexdigest(),
        ),
    ]
    assert inbox.files("employee", 202601).count() == 1
    assert inbox.files("employee", 202602).count() == 0


def test_modification_time_filter_is_pushed_down(spark, tmp_path, capsys):
    for day in (1, 2, 3):
        write_feed_file(tmp_path / f"{day}.json", "2026-01", [], day)
    time_range = datetime(2026, 9, 2), datetime(2026, 9, 3)
    for use_hadoop in False, True:
        files_df = (
            FolderInbox(spark, str(tmp_path), use_hadoop).modified(*time_range).files()
        )
        metadata_df = documents.examine_files(files_df)
        assert values(metadata_df, "file_path", "record_count") == [("2.json", 0)]
    files_df.explain("formatted")
    assert "GreaterThanOrEqual(modificationTime" in capsys.readouterr().out


def test_large_directory_tree_is_listed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(walk, "FOLDERS_PER_TURN", 2)
    names = sorted(f"{a}/{b}/{c}/f.json" for a in "ab" for b in "cd" for c in "ef")
    for name in [*names, "a/_uploading/f.json", "a/.f.json"]:
        write_feed_file(tmp_path / name, "2026-01", [])
    assert values(FolderInbox(spark, str(tmp_path)).files(), "file_path") == names


def test_multi_chunk_file_is_numbered_consecutively_and_fails_if_modified(
    spark, tmp_path
):
    write_feed_file(
        tmp_path / "a.json", "2026-01", [{"actual": n} for n in range(1, 200_001)]
    )
    files_df = FolderInbox(spark, str(tmp_path)).files()
    staged_df = documents.read_file_records(
        files_df, materialize(documents.examine_files(files_df)), EMPLOYEE_FEED
    )
    matching_df = staged_df.filter(
        "string(line_no) = actual_text AND month_text = '2026-01'"
    )
    assert matching_df.count() == 200_000
    write_feed_file(tmp_path / "a.json", "2026-01", [{"actual": 1}])
    with pytest.raises(Exception, match="changed while it was being loaded"):
        staged_df.count()


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderInbox(spark, str(tmp_path)).files("employee")


def test_restored_folder_matches_archive_for_edge_case_file_names(spark, tmp_path):
    names = [
        "plain",
        "_hidden",
        "../../outside",
        "a b+%=/-ก",
        "x" * 168 + "202608" + "y" * 500,
    ]
    files = [
        {
            "file_path": f"employee/{name}.json",
            "modified_at": datetime(1950 + 30 * index, 3, 8, 2, 30, 0, index),
            "content": (BYTE_ORDER_MARK + "ก\r\n") * index,
        }
        for index, name in enumerate(names)
    ]
    archive_inbox = ArchiveInbox(
        create_snapshot(spark, tmp_path, {"feed_files": files})
    )
    inboxes = archive_inbox.restored("employee"), archive_inbox
    assert isinstance(inboxes[0], FolderInbox)
    for month in None, 202608:
        folder_df, archive_df = (
            documents.examine_files(i.files("employee", month)) for i in inboxes
        )
        assert values(folder_df.drop("location")) == values(archive_df)


def test_restore_fails_when_executors_write_to_unshared_storage(
    spark, tmp_path, monkeypatch
):
    file = {"file_path": "employee/a.json", "modified_at": NOW, "content": "{}"}
    archive_inbox = ArchiveInbox(
        create_snapshot(spark, tmp_path, {"feed_files": [file]})
    )
    write = archives._write_files
    local_uri = f"file:{tmp_path}"
    monkeypatch.setattr(
        archives, "partial", lambda *_: lambda batches: write(local_uri, batches)
    )
    with pytest.raises(FileNotFoundError, match="1 files were written"):
        archive_inbox.restored("employee")


def test_path_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    paths_df = spark.range(20_000).selectExpr("id", "concat(id, '.json') AS file_path")
    matched_ids = values(
        paths_df.filter(
            documents.build_path_bloom_filter(paths_df.filter("id < 1000"))
        ),
        "id",
    )
    assert matched_ids[:1000] == list(range(1000)) and len(matched_ids) < 1100
