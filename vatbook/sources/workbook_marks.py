"""Mark cells of uploaded workbooks by a red border, leaving everything else as it is.

A border changes neither texts nor fills, so a marked workbook closes like its
original. The parts of the file are edited as text: only the marked cells' style
numbers change, and new styles are added at the end of the style sheet.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatbook.sources.workbook_writer import PLAIN_STYLES, STYLES_RELATION, STYLES_TYPE
from vatbook.sources.workbooks import column_index, month_sheets

STYLES = "xl/styles.xml"
_SIDES = "".join(f'<{side} style="medium"><color rgb="FFFF0000"/></{side}>' for side in ("left", "right", "top", "bottom"))
_TAG = re.compile(r"""<((?:\w+:)?)(row|c)\b((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ATTRIBUTE = r"""\s%s\s*=\s*["']([^"']*)["']"""

MARKED_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("marked", T.LongType()),
                              T.StructField("content", T.BinaryType())])


def _attribute(attributes: str, name: str) -> str | None:
    found = re.search(_ATTRIBUTE % name, attributes)
    return found and found[1]


def _items(styles: str, group: str) -> tuple[re.Match, list[str]]:
    """A list in the style sheet: its match (start tag, content, end tag) and its items."""
    found = re.search(rf"(<(?:\w+:)?{group}\b[^>]*>)(.*?)(</(?:\w+:)?{group}>)", styles, re.S)
    if found is None:
        raise ValueError(f"the workbook's style sheet has no {group}")
    item = {"borders": "border", "cellXfs": "xf"}[group]
    return found, re.findall(rf"<(?:\w+:)?{item}\b[^>]*?(?:/>|>.*?</(?:\w+:)?{item}>)", found[2], re.S)


def _extend(styles: str, group: str, new: list[str]) -> str:
    found, items = _items(styles, group)
    start = re.sub(r'count="\d+"', f'count="{len(items) + len(new)}"', found[1])
    return styles[:found.start()] + start + found[2] + "".join(new) + found[3] + styles[found.end():]


def _bordered(style: str, border: int) -> str:
    """A cell style with this border in place of its own."""
    style = re.sub(r'\s(borderId|applyBorder)="[^"]*"', "", style)
    return re.sub(r"^(<(?:\w+:)?xf)\b", rf'\1 borderId="{border}" applyBorder="1"', style)


def _mark_sheet(xml: str, cells: set[tuple[int, int]], style_of) -> str:
    """The sheet with other style numbers for the cells, given as (row, column) from 1."""
    row = column = 0

    def mark(tag: re.Match) -> str:
        nonlocal row, column
        prefix, name, attributes = tag.groups()
        place = _attribute(attributes, "r")
        if name == "row":
            row, column = int(place) if place else row + 1, 0
            return tag[0]
        column = column_index(re.match("[A-Z]+", place)[0]) + 1 if place else column + 1
        if (row, column) not in cells:
            return tag[0]
        style = style_of(int(_attribute(attributes, "s") or 0))
        return f'<{prefix}c s="{style}"' + re.sub(_ATTRIBUTE % "s", "", attributes) + ">"

    return _TAG.sub(mark, xml)


def mark_workbook(content: bytes, cells: dict[int, set[tuple[int, int]]]) -> bytes:
    """A copy of the workbook with these cells marked: month of the sheet -> (row, column) from 1."""
    source = zipfile.ZipFile(io.BytesIO(content))
    parts = {info.filename: source.read(info) for info in source.infolist()}
    infos = {info.filename: info for info in source.infolist()}
    if STYLES not in parts:
        parts[STYLES] = PLAIN_STYLES.encode()
        for part, end, line in (("[Content_Types].xml", "</Types>", STYLES_TYPE),
                                ("xl/_rels/workbook.xml.rels", "</Relationships>", STYLES_RELATION.format("rIdStyles"))):
            parts[part] = parts[part].decode().replace(end, line + end).encode()
    styles = parts[STYLES].decode()
    border, old = len(_items(styles, "borders")[1]), _items(styles, "cellXfs")[1]
    new: dict[int, int] = {}
    style_of = lambda style: new.setdefault(style, len(old) + len(new))
    for month, member in month_sheets(source):
        if cells.get(month):
            parts[member] = _mark_sheet(parts[member].decode(), cells[month], style_of).encode()
    if new:
        styles = _extend(styles, "borders", [f"<border>{_SIDES}<diagonal/></border>"])
        styles = _extend(styles, "cellXfs", [_bordered(old[style], border) for style in new])
        parts[STYLES] = styles.encode()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as copy:
        for name, data in parts.items():
            copy.writestr(infos.get(name, name), data)
    return out.getvalue()


def _mark_batches(batches):
    for batch in batches:
        rows = []
        for path, content, cells in zip(batch["path"], batch["content"], batch["cells"]):
            by_month: dict[int, set[tuple[int, int]]] = {}
            for cell in cells:
                by_month.setdefault(cell["month"], set()).add((cell["row_no"], cell["col_no"]))
            rows.append((path, len(cells), mark_workbook(content, by_month)))
        yield pd.DataFrame(rows, columns=MARKED_SCHEMA.names)


def marked_copies(files: DataFrame, cells: DataFrame) -> DataFrame:
    """A copy of each file (path, content) with its cells (path, month, row_no, col_no) marked."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = cells.groupBy("path").agg(F.collect_set(F.struct("month", "row_no", "col_no")).alias("cells"))
    none = F.array().cast("array<struct<month:int,row_no:int,col_no:int>>")
    both = files.select("path", "content").repartition(n, "path").join(marks, "path", "left")
    return both.withColumn("cells", F.coalesce("cells", none)).mapInPandas(_mark_batches, MARKED_SCHEMA)


# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
