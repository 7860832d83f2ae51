"""Helpers to copy a data directory with edge-case rows appended, or with empty tables.

All rows here, including the corrupted headers, lines and reports, are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from treeframe.sources.tables import TABLE_SCHEMAS

FIXED_TABLES = ("weather_header", "car_domains", "car_trees", "nation", "region")
TABLES = {*TABLE_SCHEMAS, *FIXED_TABLES, "orders", "customer", "lineitem"}

_MAY = datetime(2025, 5, 31, 23, 59, 59, 999_999)
_JUNE = datetime(2025, 6, 1)
_CAR_VALUES = ("fair", "cheap", "4", "5", "roomy", "top")
# 30 uninformative attributes and 300 classes produce a chain of splits whose ids overflow.
_DEEP_HEADER = "".join(f"a{i}: u, v\n" for i in range(30)) + "Class values: "
_DEEP_HEADER += ",".join(f"c{i}" for i in range(300))
_HEADERS = {
    -1: "Name File: x\ra b: 1 0, 2 , : ignored\r\na b:x,y,,\n\nClass values: 9, 10, null",
    -2: _DEEP_HEADER,
    -3: None,
    -4: "Class values: p\na: x",
    -5: "a: x, x \nb\nClass values:p",
    -6: "a: ,,\nClass values: p\nClass values: q",
    -7: ": x\nClass values: p:q",
}
_LINES = {
    -1: [
        "10,x,9",
        "10,x,10",
        ",y,null",
        "2,y,9,extra",
        "2,y,9,,",
        None,
        "",
        ",,,",
        "2,y",
        "2, y,9",
    ]
    + ["new,x,9", "a:b,x,9", "2,,9"] * 3,
    -2: ["v," * 30 + "c1", "v," * 30 + "c2"],
    -3: ["x,p"],
    -8: ["x,p", None],
}
_REPORTS = [
    (-1, _MAY, "a b = 2 : 9\na b = \n|----a b =  : null\na b = 2 : 10"),
    (
        -1,
        _MAY,
        "a b = 10\n|----x = y = <=3 : \n\n|----x = y = = : 9\na b =  : 10\na b = 2 : 9",
    ),
    (-2, _MAY, "a0 = v\n|----a1 = v : c1"),
    (-2, _JUNE, "a1 = v\n|----a0 = v : c1"),
    (-2, _JUNE, ""),
    (-3, _JUNE, ""),
    (-3, _JUNE, ""),
]

EDGE_CASE_ROWS = {
    "header_files": [
        (dataset, f"{dataset}.txt", text) for dataset, text in _HEADERS.items()
    ],
    "data_lines": 2
    * [
        (dataset, dataset, line_no, (_JUNE, _MAY)[line_no % 2], line)
        for dataset, lines in _LINES.items()
        for line_no, line in enumerate(lines, start=1)
    ],
    "report_files": [
        (
            index - 100,
            dataset,
            ts,
            f"Elapsed time: 1\n\n---new tree---\n\n{body}\n\n---end tree---",
        )
        for index, (dataset, ts, body) in enumerate(_REPORTS)
    ]
    + [(-1, -1, _JUNE, "Elapsed time: 1\n\n---new tree---"), (-2, -1, _JUNE, None)],
    "weather_lines": list(
        enumerate(["", ",,", "hazy,,?", "hail,icy,?,still,clay,9,2,wait"], -5)
    ),
    "car_ratings": 2
    * [
        (-1, -1, None, datetime(2025, 6, 8), _MAY, *_CAR_VALUES, "recall"),
        (-2, -1, -1, datetime(2025, 6, 8, 0, 0, 0, 1), _JUNE, *_CAR_VALUES, "buy"),
        (-3, -1, -1, _MAY, _JUNE, *_CAR_VALUES, "prize"),
        (-4, None, -2, None, _JUNE, *_CAR_VALUES, "maybe"),
        (-5, -1, -1, datetime(2025, 6, 1, 0, 0, 1, 900_000), _JUNE, *[None] * 6, "buy"),
    ],
    "car_offers": 2
    * [
        (-1, 2, -1, None, _MAY, True, *_CAR_VALUES),
        (-1, 1, -2, _JUNE, _JUNE, False, *_CAR_VALUES),
        (-2, 1, None, _MAY, _MAY, False, *[None] * 6),
    ],
    "dealer_trees": [(-1, -1, "", "open", -1, None), (-2, -2, "", "leaf", -1, "maybe")],
    "inspections": [
        (-1, "", "a b", "a_b", "a,b:c", "x\r\ny", "?", "\U0001d4b5", "ｚ", -1, 10)
        + (None, None, "", "", "", 0, -5, float("inf"), "it's new"),
        (-2, *[None] * 17, float("-inf"), ""),
        (-5, "never trained on", *[None] * 16, float("nan"), "pass"),
    ],
    "orders": [(-1, None, "F", 1.0, _MAY, "1-URGENT"), (-2, 1, None, 1.0, None, None)],
    "lineitem": [
        (-1, 1, 1, 1, float("nan"), 1.0, 0.0, 0.0, "A", "F", _MAY),
        (-1, 1, 1, 1, 1.0, None, 0.0, 0.0, None, "F", _MAY),
    ],
}


def copy_tables(source_dir: str, target_dir: Path, empty: bool = False) -> str:
    """Copy the tables and append `EDGE_CASE_ROWS`; if ``empty``, populate only `FIXED_TABLES`."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if not empty:
            columns = [column for column in table.column_names if column != "remark"]
            records = [
                dict(zip(columns, row, strict=True))
                for row in EDGE_CASE_ROWS.get(name, [])
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(records, table.schema)]
            )
        elif name not in FIXED_TABLES:
            table = table.slice(0, 0)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
