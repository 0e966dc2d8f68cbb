import json
import shutil

import pytest

from tests.small_shop import D1, D3, write_extracts
from tillhouse.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_extracts_to_kpi_export(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--extracts",
                write_extracts(tmp_path).pattern,
                "--date",
                D1,
            ]
        )
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert report["passed"] and report["failed_rules"]["bad_amount"] == 1
    assert report["row_counts"] == {
        "ODS-订单": 9,
        "DWD-订单事实": 4,
        "DWS-用户汇总": 2,
        "ADS-KPI": 1,
    }
    for command in (
        "repair user",
        f"release --date {D1}",
        "compact ods_order",
        f"gate --end {D1}",
        "audit",
    ):
        assert main([*command.split(), *warehouse_args]) == 0

    assert (
        main(
            ["table", "ads_daily_kpi", *warehouse_args, "--csv", str(tmp_path / "out")]
        )
        == 0
    )
    (csv_path,) = (tmp_path / "out" / f"dt={D1}").glob("*.csv")
    header, row = csv_path.read_text().splitlines()
    assert dict(zip(header.split(","), row.split(",")))["order_cnt"] == "4"

    assert main(["star", *warehouse_args, "--date", D1]) == 0
    assert "Novels" in capsys.readouterr().out
    assert (
        main(["query", "sales_by_region", "--data", str(tmp_path / "warehouse")]) == 0
    )
    assert "北京" in capsys.readouterr().out

    inbox_partition = tmp_path / "inbox" / f"dt={D1}"
    inbox_partition.mkdir(parents=True)
    shutil.copy(tmp_path / f"biz_order_{D1}.csv", inbox_partition)
    assert (
        main(
            ["stream", "facts", *warehouse_args, "--inbox", str(inbox_partition.parent)]
        )
        == 0
    )
    assert spark.table("cli_dwd.dwd_fact_order_live").count() == 4


def test_load_and_gate_exit_with_error_for_day_without_orders(tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path), "--prefix", "empty_"]
    assert main(["load", *warehouse_args, "--date", D3]) == 1
    assert main(["gate", *warehouse_args, "--start", D1, "--end", D3]) == 1


def test_queries_are_listed_and_run_by_name(awkward_dir, capsys):
    assert main(["list"]) == 0
    assert "order_funnel: How far" in capsys.readouterr().out
    assert main(["query", "order_funnel", "--data", awkward_dir]) == 0
    assert "placed_cnt" in capsys.readouterr().out


def test_invalid_date_is_rejected_before_any_write(tmp_path):
    with pytest.raises(SystemExit):
        main(["load", "--warehouse", str(tmp_path), "--date", "all"])
    assert list(tmp_path.iterdir()) == []
