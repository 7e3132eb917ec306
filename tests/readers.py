"""Test helpers that parse generated XLSX and PDF reports the way a viewer would."""

import io
import re
import zipfile
import zlib
from xml.etree import ElementTree


def read_workbook(content: bytes) -> dict[str, list[list[str]]]:
    """Return each sheet's rows as cell text; every part of the archive must be well-formed XML."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    return {
        sheet.get("name"): [
            ["".join(cell.itertext()) for cell in row]
            for row in parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"].findall(
                ".//{*}row"
            )
        ]
        for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet")
    }


def read_pdf(content: bytes) -> list[list[str]]:
    """Return each page's text lines, following the trailer, xref offsets and stream lengths."""
    xref_table = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", content)[1]) :]
    assert content.startswith(b"%PDF-") and xref_table.startswith(b"xref")
    offsets = [
        0,
        *map(int, re.findall(rb"(\d{10}) 00000 n \n", xref_table)),
        len(content),
    ]

    def resolve_references(pattern: bytes, source: bytes) -> list[bytes]:
        object_ids = map(
            int, re.findall(rb"(\d+) 0 R", b"".join(re.findall(pattern, source)))
        )
        return [
            content[slice(*offsets[n : n + 2])].split(b"%d 0 obj\n" % n, 1)[1]
            for n in object_ids
        ]

    def decode_stream(stream: bytes) -> str:
        header = re.match(rb"<</Length (\d+)(/Filter/FlateDecode)?>>\nstream\n", stream)
        data = stream[header.end() :][: int(header[1])]
        return (zlib.decompress(data) if header[2] else data).decode("cp1252")

    def decode_text(literal: str, glyphs: str) -> str:
        utf16_bytes = bytes.fromhex(
            "".join(glyph_to_unicode[glyph] for glyph in re.findall("....", glyphs))
        )
        return re.sub(r"\\(.)", r"\1", literal) + utf16_bytes.decode("utf-16-be")

    def extract_lines(page: bytes) -> list[str]:
        page_stream = "".join(
            map(decode_stream, resolve_references(rb"/Contents\[.*?\]", page))
        )
        text_pattern = r"\(((?:[^\\()]|\\.)*)\) Tj|\[<(\w+)> -?\d+\] TJ"
        lines = (
            "".join(decode_text(*match) for match in re.findall(text_pattern, row))
            for row in page_stream.split("\n")
        )
        return list(filter(None, lines))

    [page_tree] = resolve_references(
        rb"/Pages \d+ 0 R", *resolve_references(rb"/Root \d+ 0 R", xref_table)
    )
    cmaps = resolve_references(
        rb"/ToUnicode \d+ 0 R",
        b"".join(resolve_references(rb"/Own \d+ 0 R", page_tree)),
    )
    glyph_to_unicode = dict(
        re.findall(r"<(\w{4})> <(\w+)>", "".join(map(decode_stream, cmaps)))
    )
    return [
        extract_lines(page) for page in resolve_references(rb"/Kids\[.*?\]", page_tree)
    ]


def count_report_rows(file_format: str, content: bytes) -> int:
    """Return the number of data rows in a PDF or spreadsheet report."""
    if file_format == "PDF":
        statuses = "  On Target", "  Watch", "  Below Target", "  N/A"
        return sum(
            line.endswith(statuses) for page in read_pdf(content) for line in page
        )
    return sum(
        len(rows) - 1
        for name, rows in read_workbook(content).items()
        if name != "About"
    )
