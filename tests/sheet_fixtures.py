"""Hand-built sheets and masters used by several tests (invented rows)."""

from __future__ import annotations

import datetime as dt

from vatbook.sources.tables import SCHEMAS

HEADER = ["单位名称", "日期", "发票张数", "发票号", "单票合计", "金额", "税额", "备注"]
LOADED = dt.datetime(2026, 4, 5, 9, 0)


def invoice(name, count, gross, net, tax, fill=None):
    """A data row in the standard column order; fill is the colour of column F."""
    cells = [name, None, count, None, gross, net, tax, None]
    fills = [None] * 8
    fills[5] = fill
    return cells, fills


# The worked March example: three sections, blank and summary rows, highlights.
MARCH = [
    (["本月开出专票"], [None]),
    (HEADER, [None] * 8),
    invoice("甲公司", "1", "113", "100", "13"),
    invoice("乙", "2", "226", "200", "26"),
    invoice("甲公司", "1", "565", "500", "65", "FFFFFF00"),
    ([], []),
    invoice("甲公司", "1", "-56.50", "-50", "-6.50"),
    invoice("市统计局", "1", "113", "100", "13"),
    invoice("小计", "6", "960.50", "850", "110.50"),
    (["本月开出普票"], [None]),
    (HEADER, [None] * 8),
    invoice("甲公司", "1", "106", "100", "6"),
    invoice("丙集团", "1", "318", "300", "18"),
    invoice("丁商店", "1", "53", "50", "3"),
    invoice("丁商店", "1", "106", "100", "6", "FFFF0000"),
    (["本月收到进项"], [None]),
    (HEADER, [None] * 8),
    invoice("戊供应商", "1", "452", "400", "52"),
    invoice("戊供应商", "1", "113", "100", "13", "FF92D050"),
    ([], []),
    invoice("己供应商", "1", "113", "100", "13"),
]

CUSTOMERS = [
    ("001", "甲公司", "甲", "", 1),
    ("002", "乙有限公司", "乙", "", 2),
    ("003", "丙一分公司", "", "丙集团", 3),
    ("004", "丙二分公司", "", "丙集团", 4),
]


def sheet_rows(spark, sheet, book="B1", year=2026, month=3, file_name="uploads/B1/2026年3月.xlsx",
               loaded_at=LOADED):
    rows = [(file_name, loaded_at, book, year, month, i + 1, cells, fills)
            for i, (cells, fills) in enumerate(sheet)]
    return spark.createDataFrame(rows, SCHEMAS["sheet_rows"])


def customers(spark, rows=CUSTOMERS):
    return spark.createDataFrame(rows, SCHEMAS["customer_master"])
