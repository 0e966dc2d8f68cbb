"""Generate small synthetic input tables with a high rate of data quality issues of every kind.

Low cardinality makes ties and conflicts frequent. The order, user and product ids each have a hot key covering about
a third of the rows, and some timestamps fall in New York's daylight saving time gap on 10 March 2024.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import ODS_CATEGORY, ODS_ORDER, ODS_PRODUCT, ODS_USER, Table

LOAD_DAYS = [
    "2024-02-05",
    "2024-02-06",
    "2024-02-15",
    "2024-02-29",
    "2024-03-09",
    "2024-03-10",
    "2024-03-11",
]
EXTRACT_DAYS = LOAD_DAYS[:2]

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "b,c",
    'say "hi"',
    "back\\slash\\",
    "北京",
    "～",
    "😀",
    "é",
    "#1",
    "x\ny",
    "x\r",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024",
    "0000-01-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
]
MALFORMED_TIMES = [
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-3-1 10:00:00",
]
EXTREME_TIMES = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1970-01-01 00:00:00",
    "2024-04-01 00:00:00",
]
CLOCK_TIMES = [
    "00:00:00",
    "01:45:00",
    "02:15:00",
    "02:16:00",
    "02:46:01",
    "03:10:00",
    "23:50:00",
]
AMOUNTS = [
    Decimal(text)
    for text in ("10.00", "10.00", "10.00", "0.01", "25.55", "99999999.99")
]
BAD_FIELDS = [
    " 7",
    "9" * 20,
    *'x 1.5 1e3 +7 300 1.005 .5 99999999.995 "1,000" "3" \\N ""'.split(),
]

_TYPES = {
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "decimal(10,2)": pa.decimal128(10, 2),
}


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.92 else self.choice(edge_cases)

    def key(self, max_key: int) -> int | None:
        return self.mostly(
            1 if self.random() < 1 / 3 else self.randint(2, max_key), None, 0, -5, 2**62
        )

    def time(self, load_day: str, lookback_days: int) -> str | None:
        day = date.fromisoformat(load_day) - timedelta(
            days=self.randint(0, lookback_days)
        )
        return self.mostly(
            f"{day} {self.choice(CLOCK_TIMES)}",
            *BAD_TIMES,
            *MALFORMED_TIMES,
            *EXTREME_TIMES,
        )


def write_edge_case_tables(output_dir: Path, seed: int = 0, scale: int = 1) -> None:
    """Write all nine input tables. A ``scale`` of 0 produces empty tables."""
    rng = _RandomDataGenerator(seed)
    generators = {
        ODS_ORDER: (_generate_order, 400),
        ODS_USER: (_generate_user, 25),
        ODS_PRODUCT: (_generate_product, 25),
        ODS_CATEGORY: (_generate_category, 16),
    }
    for table, (generate_row, rows_per_day) in generators.items():
        rows = [
            (*generate_row(rng, day), day)
            for day in LOAD_DAYS
            for _ in range(rows_per_day * scale)
        ]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        _write_parquet(
            output_dir,
            table.name,
            {field.name: _TYPES[field.type] for field in table.all_fields},
            rows,
        )
        line_types = {
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "line": pa.string(),
            "dt": pa.string(),
        }
        _write_parquet(
            output_dir,
            f"biz_{table.subject}_csv",
            line_types,
            _generate_csv_lines(rng, table, rows) if scale else [],
        )
    tree_rows = [
        (root_no, rng.choice(TEXTS), rng.choice([None, [], rng.choices(TEXTS, k=3)]))
        for root_no in rng.sample(range(-20, 80), 12 * scale)
    ]
    tree_types = {
        "root_no": pa.int64(),
        "root_name": pa.string(),
        "children": pa.list_(pa.string()),
    }
    _write_parquet(output_dir, "category_tree", tree_types, tree_rows)


def _generate_order(dice: _RandomDataGenerator, day: str) -> tuple:
    amount = dice.mostly(dice.choice(AMOUNTS), None, Decimal(0), Decimal(-3))
    status = dice.mostly(dice.randint(1, 5), None, 0, 6, -1)
    return (
        dice.key(1500),
        dice.key(20),
        dice.key(20),
        amount,
        status,
        dice.time(day, 4),
        dice.time(day, 1),
    )


def _generate_user(dice: _RandomDataGenerator, _day: str) -> tuple:
    name, city, province = (
        dice.mostly(default, *TEXTS)
        for default in ("name", "town", dice.choice("NNNS"))
    )
    user_id = dice.key(20)
    gender = dice.mostly(1, None, 0, 2, 9)
    return (
        user_id,
        name,
        gender,
        city,
        province,
        dice.mostly("2024-02-04 02:30:00", *BAD_TIMES, *EXTREME_TIMES),
    )


def _generate_product(dice: _RandomDataGenerator, _day: str) -> tuple:
    product_id = dice.key(26)
    category_id = dice.mostly((product_id or 0) % 12, None, 3, 77)
    name = dice.mostly("thing", *TEXTS)
    price = dice.mostly(AMOUNTS[0], None, Decimal(0), *AMOUNTS)
    return product_id, name, category_id, price, dice.mostly("acme", *TEXTS)


def _generate_category(dice: _RandomDataGenerator, _day: str) -> tuple:
    category_id = dice.mostly(dice.randint(1, 10), None, 0)
    return (
        category_id,
        dice.mostly(f"category {category_id}", *TEXTS),
        dice.mostly((category_id or 1) - 1, None, 99, category_id, 9),
    )


def _generate_csv_lines(
    dice: _RandomDataGenerator, table: Table, rows: list[tuple]
) -> list[tuple]:
    """Render the earliest loads as CSV lines, corrupting some. Each day's second file uses CRLF line endings."""
    header = ",".join(table.columns[:-1])
    line_rows = []
    for day in EXTRACT_DAYS:
        records = [row[:-1] for row in rows if row[-1] == day]
        for part, line_ending in enumerate(("", "\r")):
            lines = [
                header,
                *(
                    _corrupt_line(dice, _to_csv_line(record), header)
                    for record in records[part::2]
                ),
            ]
            line_rows += [
                (f"{day}-{part}.csv", line_no, line + line_ending, day)
                for line_no, line in enumerate(lines, 1)
            ]
    return line_rows


def _to_csv_line(record: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(record)
    return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")


def _corrupt_line(dice: _RandomDataGenerator, line: str, header: str) -> str:
    fields = line.split(",")
    if '"' not in line and dice.random() < 0.2:
        fields[dice.randrange(len(fields))] = dice.choice(BAD_FIELDS)
    return dice.mostly(
        ",".join(fields), "", "  ", ",", header, fields[0], f"{line},extra"
    )


def _write_parquet(
    output_dir: Path,
    table_name: str,
    column_types: dict[str, pa.DataType],
    rows: list[tuple],
) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, output_dir / f"{table_name}.parquet")
