"""Parse the TrueType metrics and glyph mappings needed to embed a font in a PDF."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

# (platform ID, encoding ID) pairs of Unicode cmap subtables, widest coverage first.
_UNICODE_MAPS = [(3, 10), (0, 4), (3, 1), (0, 3)]


class Font(NamedTuple):
    """A compressed font file and its uncompressed ``size``. Metrics are in 1/1000 em.

    ``glyphs`` maps each character to its glyph ID and advance width.
    """

    packed: bytes
    size: int
    box: tuple[int, ...]
    glyphs: dict[str, tuple[int, int]]


def read_font(content: bytes) -> Font:
    """Parse the contents of a ``.ttf`` file. Raise ``ValueError`` for any other format."""

    def unpack(fmt: str, offset: int) -> tuple:
        return struct.unpack_from(f">{fmt}", content, offset)

    def parse_cmap_subtable(offset: int) -> Iterator[tuple[int, int]]:
        if unpack("H", offset) == (12,):
            for group in range(*unpack("I", offset + 12)):
                start_code, end_code, glyph_id = unpack("3I", offset + 16 + 12 * group)
                yield from (
                    (code, glyph_id + code - start_code)
                    for code in range(start_code, end_code + 1)
                )
            return
        [array_size] = unpack("H", offset + 6)
        for segment_offset in range(offset + 14, offset + 14 + array_size, 2):
            end_code, start_code, id_delta, range_offset = unpack(
                f"H{array_size}xH{array_size - 2}xH{array_size - 2}xH", segment_offset
            )
            for code in range(start_code, min(end_code, 0xFFFE) + 1):
                glyph_offset = (
                    segment_offset
                    + 2
                    + 3 * array_size
                    + range_offset
                    + 2 * (code - start_code)
                )
                [glyph_id] = unpack("H", glyph_offset) if range_offset else [code]
                yield code, glyph_id and (glyph_id + id_delta) % 0x10000

    try:
        table_offsets = dict(
            unpack("4s4xI", 12 + 16 * n) for n in range(*unpack("H", 4))
        )
        cmap_offset = table_offsets[b"cmap"]
        _glyf_offset = table_offsets[b"glyf"]
        encoding_records = [
            unpack("HHI", cmap_offset + 4 + 8 * n)
            for n in range(*unpack("H", cmap_offset + 2))
        ]
        subtable_offsets = [
            cmap_offset + record[2]
            for encoding in _UNICODE_MAPS
            for record in encoding_records
            if record[:2] == encoding
        ]
        units_per_em, *bbox = unpack("H16x4h", table_offsets[b"head"] + 18)
        widths = unpack(
            "H2x" * unpack("H", table_offsets[b"hhea"] + 34)[0], table_offsets[b"hmtx"]
        )
        glyphs = {
            chr(code): (
                glyph_id,
                1000 * widths[min(glyph_id, len(widths) - 1)] // units_per_em,
            )
            for code, glyph_id in parse_cmap_subtable(subtable_offsets[0])
            if glyph_id
        }
    except (struct.error, LookupError) as error:
        raise ValueError("this is no TrueType font with Unicode characters") from error
    return Font(
        zlib.compress(content),
        len(content),
        tuple(1000 * n // units_per_em for n in bbox),
        glyphs,
    )
