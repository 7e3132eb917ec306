"""Tests for the feed reader on chunk boundaries and on deeply nested or large synthetic files."""

import io
import tracemalloc
from itertools import chain, repeat

import pytest

from tallyhouse.functions import feed_json
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tests.support import generate_typos
from tests.test_documents import EDGE_CASE_DOCUMENTS, parse_expected_staging_rows

FEED_FIELDS = list(EMPLOYEE_FEED.members.values())


def records(text: str, fields=FEED_FIELDS) -> list[tuple]:
    if not (metadata := feed_json.scan_file_metadata(io.BytesIO(text.encode()).read)):
        return []
    batches = feed_json.iter_record_batches(
        io.BytesIO(text.encode()).read, metadata, fields
    )
    rows = [
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch))
    ]
    assert len(rows) == metadata.record_count
    return rows


@pytest.mark.parametrize("chunk_bytes", [1, 7, 40, 1 << 20])
def test_parsing_is_independent_of_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(feed_json, "CHUNK_BYTES", chunk_bytes)
    boundary_cases = [
        r'{"records": [{"actual": "}, {"}, {"x": {"y": {}}, "actual": -1.5e+10}], "period": "é😀"}',
        '{"records": [{"actual": 1}], "records": [{"actual": 2}, {"target": [{}, []]}], "z": {}}',
        '{"records": [{"actual": 1}, 2, {"actual": 3}], "metrics": [{"actual": 4}, {}]}',
        '{"records": [{"actual": 1}, null, {}, [["actual", "x"]], {}]}',
    ]
    for text in [
        *boundary_cases,
        *generate_typos(
            EDGE_CASE_DOCUMENTS + boundary_cases * 5, '{}[]",:\\ \n01.-eu', 4000
        ),
    ]:
        expected = sorted(
            parse_expected_staging_rows(
                [{"file_path": "employee/a.json", "content": text}]
            )
        )
        assert records(text) == [row[2:] for row in expected], text


def test_deeply_nested_value_is_preserved_verbatim():
    nested_json = '[{"a": ' * 50_000 + "1.50" + " }]" * 50_000
    text = f'{{"x": {nested_json}, "records": [{{"actual": 1}}, {{"actual": {nested_json}}}, {{"actual": 3}}]}}'
    assert records(text, ["actual"]) == [(None, "1"), (None, nested_json), (None, "3")]


@pytest.mark.parametrize("opening", [b'{"records": [', b'{"records": [}'])
def test_peak_memory_is_bounded_for_200_mb_file(opening):
    one_mb_chunk = b'{"actual": 1.50, "note": "%b"},' % (b"x" * 1971) * 500

    def make_reader():
        chunks = chain(
            [opening], repeat(one_mb_chunk, 200), [b'{}], "period": "last"}']
        )
        return lambda _size: next(chunks, b"")

    tracemalloc.start()
    metadata = feed_json.scan_file_metadata(make_reader())
    batches = (
        feed_json.iter_record_batches(make_reader(), metadata, ["actual"])
        if metadata
        else []
    )
    record_count = sum(periods.to_pylist().count("last") for periods, _ in batches)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record_count == (0 if opening.endswith(b"}") else 100_001)
    assert peak_bytes < 12 << 20
