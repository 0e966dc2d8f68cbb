"""A synthetic shop dataset small enough to verify by hand: two daily loads and a third day without orders."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from tillhouse.schema import RAW_TABLES
from tillhouse.sources.extracts import Extracts

D1 = "2024-03-01"
D2 = "2024-03-02"
D3 = "2024-03-03"


def _make_order_lines(day: str, *orders: str) -> list[str]:
    return [f"{order},{day} 12:00:00,{day} 12:00:00" for order in orders]


_CATEGORIES = ["1,Books,0", "2,Novels,1", "3,Orphan,99", "4,Unset,"]
_EXTRACTS = {
    (D1, "category"): _CATEGORIES,
    (D2, "category"): [*_CATEGORIES, "5,Poems,1"],
    (D1, "user"): ["10,Ann,2,北京,,", "20,Bo,1,上海,,", "30,Cy,0,,,"],
    # User 10 changes city, user 20 is missing, user 30 is unchanged and user 5 is new.
    (D2, "user"): ["10,Ann,2,杭州,,", "30,Cy,0,,,", "5,Di,2,成都,,"],
    (D1, "product"): ["100,Tale,2,10.00,Acme", "200,Stray,77,20.00,Acme"],
    (D2, "product"): ["100,Tale,2,12.00,Acme", "200,Stray,77,20.00,Acme"],
    (D1, "order"): [
        *_make_order_lines(
            D1,
            "1,10,100,10.00,1",
            "2,10,100,20.00,2",
            "3,20,100,30.01,4",
            "4,20,200,40.01,5",
        ),
        # Each of these orders fails one validation rule.
        *_make_order_lines(
            D1,
            ",10,100,5.00,2",
            "6,10,100,0.00,2",
            "7,10,100,5.00,9",
            "8,99,100,5.00,2",
            "9,10,999,5.00,2",
        ),
    ],
    (D2, "order"): [
        *_make_order_lines(D2, "10,10,100,12.00,3", "11,5,200,20.00,2"),
        f"12,30,200,8.00,1,n/a,{D2} 12:00:00",
    ],
}

EXPECTED_KPIS = [
    (
        2,
        2,
        4,
        Decimal("100.02"),
        2,
        Decimal("50.01"),
        Decimal("0.5000"),
        Decimal("25.01"),
        Decimal("0.2500"),
        D1,
    ),
    (
        3,
        1,
        3,
        Decimal("40.00"),
        2,
        Decimal("32.00"),
        Decimal("0.6667"),
        Decimal("13.33"),
        Decimal("0.0000"),
        D2,
    ),
    (0, 0, *[None] * 7, D3),
]


def write_extracts(output_dir: Path) -> Extracts:
    headers = {table.subject: ",".join(table.columns[:-1]) for table in RAW_TABLES}
    for (day, subject), lines in _EXTRACTS.items():
        (output_dir / f"biz_{subject}_{day}.csv").write_text(
            "\r\n".join([headers[subject], *lines]), encoding="utf-8"
        )
    return Extracts(str(output_dir / "biz_{table}_{day}*.csv"))
