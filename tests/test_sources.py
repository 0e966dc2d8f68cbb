import csv
import uuid
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.awkward_data import TEXTS
from tests.small_shop import D1, D2
from tests.support import create_df, collect_sorted_rows
from tillhouse.plans.orders import with_parsed_timestamps
from tillhouse.schema import ODS_CATEGORY, ODS_PRODUCT
from tillhouse.sources.export import export_csv
from tillhouse.sources.extracts import Extracts, read_extract


def test_read_extract_maps_columns_by_position_and_keeps_malformed_rows(
    spark, tmp_path
):
    header = "product_id,product_name,category_id,price,brand"
    # Synthetic CSV lines, most of them intentionally malformed.
    expected_by_line = {
        header: (None, "product_name", None, None, "brand"),
        '1,"7"" nail, thin",2,1.005, Acme ': (
            1,
            '7" nail, thin',
            2,
            Decimal("1.01"),
            " Acme ",
        ),
        '2,\\N,1.5,x,""': (2, None, None, None, None),
        "3,back\\slash": (3, "back\\slash", None, None, None),
        "4,,,123456789,b,extra": (4, None, None, None, "b"),
    }
    (tmp_path / "products.csv").write_text(
        "\r\n".join([header, "", *expected_by_line, ""])
    )
    assert collect_sorted_rows(read_extract(spark, ODS_PRODUCT, str(tmp_path))) == list(
        expected_by_line.values()
    )


def test_read_extract_accepts_any_number_of_extra_fields(spark, tmp_path):
    commas = "," * 30_000
    (tmp_path / "categories.csv").write_text(
        f'header\n1,Books,0{commas}\n2,"a{commas}""b",1,{commas}x\n3,"open{commas}\n'
    )
    parsed_rows = collect_sorted_rows(read_extract(spark, ODS_CATEGORY, str(tmp_path)))
    assert (
        parsed_rows[:2] == [(1, "Books", 0), (2, f'a{commas}"b', 1)]
        and parsed_rows[2][0] == 3
    )


def test_reingesting_overwrites_partition_unless_extract_is_missing(
    warehouse, tmp_path
):
    extracts = Extracts(str(tmp_path / "biz_{table}.csv"))
    for day, line in [(D1, "1,old,0"), (D2, "2,other,0"), (D1, "1,new,0")]:
        (tmp_path / "biz_category.csv").write_text(
            f"category_id,category_name,parent_id\n{line}\n"
        )
        extracts.land(warehouse, ODS_CATEGORY, day)
    Extracts(str(tmp_path / "nowhere")).land(warehouse, ODS_CATEGORY, D2)
    assert collect_sorted_rows(warehouse.read(ODS_CATEGORY)) == [
        (1, "new", 0, D1),
        (2, "other", 0, D2),
    ]


def test_exports_can_be_read_by_another_csv_parser(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    report_df = create_df(spark, "number int, text string", enumerate(TEXTS))
    for df in (report_df.limit(1), report_df):
        export_csv(df, str(tmp_path), day=D1)
    records = []
    for path in (tmp_path / f"dt={D1}").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (int(record["number"]), record["text"])
                for record in csv.DictReader(file)
            ]
    assert sorted(records) == [
        (number, text or "") for number, text in enumerate(TEXTS)
    ]
    assert (tmp_path / "notes.txt").exists()


@pytest.fixture(params=["UTC", "Asia/Shanghai"])
def in_any_jvm_zone(request, spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(request.param))
    yield
    time_zone_class.setDefault(original_zone)
