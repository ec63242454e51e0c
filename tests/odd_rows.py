"""Synthetic edge-case rows, many deliberately malformed, to append to the regular test tables."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

_MAX_EPOCH_SECONDS = 253_402_300_799
_MAX_ID = 2**63 - 1
_ONES = ",".join(["1"] * 15)

# The first column of these tables is a unique ID, which is generated and prepended to each row.
_EDGE_CASE_LINES = {
    "rating_lines": [
        ("late.txt", line)
        for line in (
            *(
                "",
                ",,,",
                "u,7",
                "u,+07,4.,0,,,",
                ",7,3,5",
                "u,7,-0,-0",
                "u,7,0.0,0",
                "u,7, 35e-1\t,12,x,y",
            ),
            *(
                "u,7,1e999,5",
                "u,7,NaN,5",
                "u,7,4d,5",
                "u,7,0x10,5",
                "u, 7,4,5",
                "u,٧,4,5",
                "u,7,4,5\r",
            ),
            *(
                f"u,-8,.5,{_MAX_EPOCH_SECONDS}",
                f"u,7,4,{_MAX_EPOCH_SECONDS + 1}",
                "u,1234567890123456789,4,5",
            ),
            *('"u,v",7,4,5', "U ,7,4,946684799", "null,9,2,946684800", "a\rb,7,1,1"),
        )
    ],
    "catalog_lines": [
        *(
            ("genres", "7,Old"),
            ("genres", "007, A\t,,A, A,\x01,,"),
            ("genres", "7,"),
            ("other", "7,B"),
        ),
        *(
            ("titles", '7, "A, B" ,,'),
            ("titles", "-8,,\U0001f3ac"),
            ("genres", "-8, "),
            ("genres", "9,A"),
        ),
        *(("titles", "10,Ａ"), ("titles", "x,y"), ("other", ""), ("other", "7")),
    ],
    "score_lines": [
        (line,)
        for line in (
            *(
                "",
                ",",
                "only",
                ",1,2",
                "u,0.7,0.7,0.7",
                "u, NaN\t,1,3",
                "u,nan,1",
                "u,-NaN",
                "u,1,,2",
            ),
            *(
                "u,1e999",
                "u,-3,2,4,,",
                "u,1e-400,1",
                "wide," + ",".join(map(str, range(20_000))),
            ),
        )
    ],
    "basket_lines": [
        (line,)
        for line in (
            "",
            ",,",
            "only",
            ",1",
            "b,1,,2",
            "b,1, 2",
            "b,1.0",
            *["b,-5,+05,5,0,-0,"] * 12,
        )
    ],
    "edge_lines": [
        (line,)
        for line in (
            "",
            " \t",
            "1",
            "1,2",
            "# 1 2",
            "\t+01  \t-2 x",
            "1 2x",
            "1 2",
            "3 3",
            "3 3",
            "4 1",
        )
    ],
    "point_lines": [
        (line,)
        for line in (
            "",
            _ONES,
            f"{_ONES}, 1e0\t,,",
            f"{_ONES},1,1",
            f"NaN,{_ONES}",
            f",{_ONES}",
            f"{_ONES},1e999",
        )
    ],
    "centroid_lines": [
        ("a/b *", f"{_ONES},1"),
        ("a/b *", f"{_ONES},1"),
        ("broken", "1,2"),
    ],
    "movies": [
        *(
            (7, "Replaced", ["Old"]),
            (7, None, [" A", "A\t", None, "", "a,b"]),
            (None, "No id", ["A"]),
        ),
        *(
            (-8, "\U0001f3ac", ["A"]),
            (9, "Ａ", ["A"]),
            (10, "No labels", [None]),
            (11, "Null list", None),
        ),
    ],
    "points": [
        (features,)
        for features in (
            *(
                None,
                [],
                [1.0] * 17,
                [None] + [1.0] * 15,
                [math.nan] + [1.0] * 15,
                [-math.inf] + [1.0] * 15,
            ),
            *[[-0.0] * 16, [0.0] * 16] * 3,
        )
    ],
}

_EDGE_CASE_ROWS = {
    "ratings": [
        *(
            (None, 7, 4.0, 5),
            ("u", None, 4.0, 5),
            ("u", 7, None, 5),
            ("u", 7, 4.0, None),
            ("u", 7, math.inf, 5),
        ),
        *(
            ("u", 7, math.nan, 5),
            ("u", 7, 4.0, -1),
            ("u", 7, 4.0, _MAX_ID),
            ("u", 7, 2.0, _MAX_EPOCH_SECONDS),
        ),
        *(
            ("", -8, 1.0, 0),
            ("", 9, 5.0, 1_800),
            ("", 10, 3.0, 3_601),
            ("", 11, 0.0, 3_601),
            ("u", 7, 3.0, 12),
        ),
        *(
            (f"pair {user}", movie, 4.0, 99)
            for user in range(8)
            for movie in (_MAX_ID, -_MAX_ID - 1)
        ),
    ],
    "baskets": [
        *((None, None), ("b", []), ("b", [None]), ("b", [7] * 12)),
        *[("b", [_MAX_ID, None, -_MAX_ID - 1, 0, 0])] * 12,
    ],
    "edges": [
        *((None, 1), (1, None), (None, None), (-1, -1), (2, 3), (2, 3), (3, 2)),
        (_MAX_ID, -_MAX_ID - 1),
    ],
}


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in a data folder, appending the edge-case rows to each."""
    for name, extra_rows in {**_EDGE_CASE_LINES, **_EDGE_CASE_ROWS}.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _EDGE_CASE_LINES:
            extra_rows = [
                (row_id, *row)
                for row_id, row in enumerate(extra_rows, pc.max(table[0]).as_py() + 2)
            ]
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in extra_rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )
