"""Assemble rendered page content streams into a PDF file.

Pages draw all text as ``/Plain 8 Tf (text) Tj`` (or ``/Bold``), using a built-in monospace font
that every PDF reader provides but that only covers Western European text. Other characters use an
embedded font fitted to the same grid. There is no text shaping, so letters in cursive scripts are
not joined.
"""

import re
import zlib
from collections.abc import Iterable
from itertools import accumulate, batched, groupby

from tallyhouse.functions.truetype import Font

_BUILT_IN = {"Plain": "Courier", "Bold": "Courier-Bold"}
_BUILT_IN_CHARACTERS = frozenset(bytes(range(256)).decode("cp1252", "ignore"))
_CELL_WIDTH = 600
_SHOWN = re.compile(r"/(\w+) (\d+) Tf \(((?:[^\\()]++|\\.)*+)\) Tj")

# Object numbers reserved for the first objects in the file.
_CATALOG, _PAGE_TREE, _FOOTER = 1, 2, 3


def shown(text: str, style: str = "Plain", size: int = 8) -> str:
    """Return the PDF operators that draw a single line of ``text``."""
    escaped = re.sub(r"[()\\]", r"\\\g<0>", re.sub(r"[\x00-\x1f\x7f]", " ", text))
    return f"/{style} {size} Tf ({escaped}) Tj"


def document(pages: Iterable[str], footer: str, font: Font | None) -> tuple[bytes, int]:
    """Build a landscape A4 PDF. Return its bytes and the number of characters replaced by ``?``."""
    encoder, page_refs = _PageEncoder(font), []
    objects = [
        b"<</Type/Catalog/Pages %d 0 R>>" % _PAGE_TREE,
        b"",
        _stream(encoder.set(footer)),
    ]
    for page in pages:
        objects.append(_stream(zlib.compress(encoder.set(page)), "/Filter/FlateDecode"))
        contents = f"/Contents[{len(objects)} 0 R {_FOOTER} 0 R]"
        objects.append(f"<</Type/Page/Parent {_PAGE_TREE} 0 R{contents}>>".encode())
        page_refs.append(f"{len(objects)} 0 R")

    font_template = (
        "/{}<</Type/Font/Subtype/Type1/BaseFont/{}/Encoding/WinAnsiEncoding>>"
    )
    fonts = "".join(font_template.format(*entry) for entry in _BUILT_IN.items())
    if encoder.used:
        fonts += f"/Own {len(objects) + 1} 0 R"
        objects += _build_font_objects(font, encoder.used, len(objects) + 1)
    objects[_PAGE_TREE - 1] = (
        f"<</Type/Pages/Count {len(page_refs)}/Kids[{' '.join(page_refs)}]/MediaBox[0 0 842 595]"
        f"/Resources<</Font<<{fonts}>>>>>>"
    ).encode()

    parts = [
        b"%PDF-1.4\n",
        *(b"%d 0 obj\n%b\nendobj\n" % item for item in enumerate(objects, 1)),
    ]
    *offsets, xref_offset = accumulate(map(len, parts))
    xref_entries = "".join(f"{offset:010} 00000 n \n" for offset in offsets)
    trailer = f"trailer\n<</Size {len(parts)}/Root {_CATALOG} 0 R>>\nstartxref\n{xref_offset}\n%%EOF\n"
    xref = f"xref\n0 {len(parts)}\n0000000000 65535 f \n{xref_entries}{trailer}"
    return b"".join(parts) + xref.encode(), encoder.lost


class _PageEncoder:
    """Encodes pages, tracking embedded-font characters (``used``) and replacements (``lost``)."""

    def __init__(self, font: Font | None) -> None:
        self.glyphs = font.glyphs if font else {}
        self.used = set()
        self.lost = 0

    def set(self, page: str) -> bytes:
        if not page.isascii():
            page = _SHOWN.sub(self._in_runs, page)
        return page.encode("cp1252")

    def _in_runs(self, match: re.Match) -> str:
        style, size, text = match.groups()
        if text and text.isascii():
            return match[0]
        printable = [
            c if c in _BUILT_IN_CHARACTERS or c in self.glyphs else "?" for c in text
        ]
        self.lost += printable.count("?") - text.count("?")
        return " ".join(
            (
                f"/{style} {size} Tf ({''.join(run)}) Tj"
                if is_built_in
                else self._fitted(list(run), size)
            )
            for is_built_in, run in groupby(
                printable, _BUILT_IN_CHARACTERS.__contains__
            )
        )

    def _fitted(self, run: list[str], size: str) -> str:
        """Fit a text run to the monospace grid, condensing it if too wide or padding it if narrow."""
        self.used.update(run)
        glyph_ids, widths = zip(*map(self.glyphs.get, run))
        target_width = _CELL_WIDTH * len(run)
        hex_codes = "".join(f"{glyph_id:04X}" for glyph_id in glyph_ids)
        scale_pct = 100 * target_width / max(sum(widths), target_width)
        padding = min(sum(widths) - target_width, 0)
        return f"/Own {size} Tf {scale_pct:.2f} Tz [<{hex_codes}> {padding}] TJ 100 Tz"


def _stream(content: bytes, entries: str = "") -> bytes:
    return b"<</Length %d%b>>\nstream\n%b\nendstream" % (
        len(content),
        entries.encode(),
        content,
    )


def _build_font_objects(font: Font, used_chars: set[str], start_id: int) -> list[bytes]:
    """Build font objects numbered from ``start_id``. The ToUnicode CMap enables search and copy."""
    glyphs = sorted((*font.glyphs[char], char) for char in used_chars)
    widths = " ".join(f"{glyph_id}[{width}]" for glyph_id, width, _ in glyphs)
    mappings = [
        f"<{glyph_id:04X}> <{char.encode('utf-16-be').hex()}>"
        for glyph_id, _, char in glyphs
    ]
    blocks = [
        f"{len(batch)} beginbfchar {' '.join(batch)} endbfchar"
        for batch in batched(mappings, 100)
    ]
    to_unicode = f"""/CIDInit /ProcSet findresource begin 12 dict begin begincmap
        /CIDSystemInfo <</Registry(Adobe)/Ordering(UCS)/Supplement 0>> def
        /CMapName /Adobe-Identity-UCS def /CMapType 2 def
        1 begincodespacerange <0000> <FFFF> endcodespacerange {" ".join(blocks)}
        endcmap CMapName currentdict /CMap defineresource pop end end"""
    left, bottom, right, top = font.box
    font_dicts = [
        f"""<</Type/Font/Subtype/Type0/BaseFont/Own/Encoding/Identity-H
        /DescendantFonts[{start_id + 1} 0 R]/ToUnicode {start_id + 4} 0 R>>""",
        f"""<</Type/Font/Subtype/CIDFontType2/BaseFont/Own/CIDToGIDMap/Identity/W[{widths}]
        /CIDSystemInfo<</Registry(Adobe)/Ordering(Identity)/Supplement 0>>
        /FontDescriptor {start_id + 2} 0 R>>""",
        f"""<</Type/FontDescriptor/FontName/Own/Flags 4/ItalicAngle 0/StemV 80
        /FontBBox[{left} {bottom} {right} {top}]/Ascent {top}/Descent {bottom}/CapHeight {top}
        /FontFile2 {start_id + 3} 0 R>>""",
    ]
    font_stream = _stream(font.packed, f"/Filter/FlateDecode/Length1 {font.size}")
    return [*map(str.encode, font_dicts), font_stream, _stream(to_unicode.encode())]
