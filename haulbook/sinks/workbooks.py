"""Write sheet grids as Excel workbooks (Office Open XML).

Spark renders and sorts the XML for every cell. Each task then only zips a report's rendered sheets
together with the static workbook parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    format_string,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from haulbook.plans.reports.bundle import SHEETS
from haulbook.plans.reports.grids import DATE, NUMBER, render_row_fragments
from haulbook.sinks.large_files import write_large_files

WORKBOOK_EXTENSION = ".xlsx"
SHEET_PART = "xl/worksheets/sheet{}.xml"

# Excel's worksheet size limits.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# CSS colours used by the trip-count check. A cell's style id is its colour's 1-based index here.
FILLS = {"orange": "FFA500", "red": "FF0000", "green": "008000", "blue": "0000FF"}

# Dates are stored as serial numbers, which spreadsheet applications only agree on from March 1900.
# Earlier dates are written as text.
_EXCEL_EPOCH = date(1899, 12, 30)
_MIN_DATE_SERIAL = 61
_DATE_STYLE = len(FILLS) + 1

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SHEET_HEAD = f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}><sheetData><row>".encode()
_SHEET_TAIL = b"</row></sheetData></worksheet>"
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"


def write_workbooks(grids: list[DataFrame], folder: str) -> DataFrame:
    """Return a lazy manifest that writes one ``<report_id>.xlsx`` per report when evaluated."""
    pieces = render_row_fragments(grids, _cell_xml).withColumns(
        {
            "path": concat(col("report_id").cast("string"), lit(WORKBOOK_EXTENSION)),
            "section": array_position(lit(list(SHEETS)), col("sheet")),
        }
    )
    return write_large_files(pieces, folder, ["row", "part"], _zip_workbook)


def _cell_xml(cell: Column) -> Column:
    def numeric_xml(style: Column | int, value: Column) -> Column:
        return concat_ws("", *map(lit, ('<c s="', style, '"><v>', value, "</v></c>")))

    text, kind = cell["text"], cell["kind"]
    fill_style = coalesce(array_position(lit(list(FILLS)), cell["color"]), lit(0))
    serial = datediff(text.try_cast("date"), lit(_EXCEL_EPOCH))
    string_xml = concat(
        lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        _escape_xml(text),
        lit("</t></is></c>"),
    )
    xml = (
        when(kind == NUMBER, numeric_xml(fill_style, text))
        .when(
            (kind == DATE) & (serial >= _MIN_DATE_SERIAL),
            numeric_xml(_DATE_STYLE, serial),
        )
        .otherwise(string_xml)
    )
    starts_row = cell["row"]["is_body"] & (cell["column_no"] == 1)
    return concat(when(starts_row, "</row><row>").otherwise(""), xml)


def _escape_xml(text: Column) -> Column:
    """Escape text for XML, using OOXML escapes such as ``_x000D_`` for unsupported characters."""

    def encode_char(char: Column) -> Column:
        escape_sequence = format_string("_x%04X_", F.ascii(char))
        return when(char.rlike(_ILLEGAL_XML_CHARS), escape_sequence).otherwise(char)

    underscores_escaped = regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    encoded = array_join(transform(split(underscores_escaped, ""), encode_char), "")
    text = when(text.rlike(f"{_ILLEGAL_XML_CHARS}|_x"), encoded).otherwise(text)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(char), lit(entity))
    return text


def _zip_workbook(file: BinaryIO, pieces: Iterator[tuple[int, bytes]]) -> None:
    """Write the workbook ZIP. Sheets are streamed with unknown size, so they always use ZIP64."""
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=1) as zip_file:
        for name, xml in _build_static_parts().items():
            zip_file.writestr(name, _XML_DECLARATION + xml)
        for sheet_no, rows in groupby(pieces, itemgetter(0)):
            with zip_file.open(
                SHEET_PART.format(sheet_no), "w", force_zip64=True
            ) as part:
                part.write(_SHEET_HEAD)
                part.writelines(xml for _, xml in rows)
                part.write(_SHEET_TAIL)


def _build_static_parts() -> dict[str, str]:
    parts = [
        (f"worksheets/sheet{n}.xml", "worksheet") for n in range(1, len(SHEETS) + 1)
    ]
    parts.append(("styles.xml", "styles"))
    overrides = "".join(
        f'<Override PartName="/xl/{name}" ContentType="{_CONTENT_TYPE.format(kind)}"/>'
        for name, kind in [("workbook.xml", "sheet.main"), *parts]
    )
    sheets = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(SHEETS, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides}</Types>"
        ),
        "_rels/.rels": _relationships_xml([("xl/workbook.xml", "officeDocument")]),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/styles.xml": _styles_xml(),
    }


def _relationships_xml(parts: list[tuple[str, str]]) -> str:
    links = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{name}"/>'
        for n, (name, kind) in enumerate(parts, 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{links}</Relationships>'


def _styles_xml() -> str:
    reserved = [
        f'<fill><patternFill patternType="{kind}"/></fill>'
        for kind in ("none", "gray125")
    ]
    solid = [
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{rgb}"/></patternFill></fill>'
        for rgb in FILLS.values()
    ]
    formats = [
        f'<xf numFmtId="0" fontId="0" fillId="{fill}" borderId="0" applyFill="1"/>'
        for fill in [0, *range(len(reserved), len(reserved) + len(solid))]
    ]
    formats.append(
        '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" applyNumberFormat="1"/>'
    )
    return (
        f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
        '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        f"<fills>{''.join(reserved + solid)}</fills><borders><border/></borders>"
        f"<cellXfs>{''.join(formats)}</cellXfs></styleSheet>"
    )
