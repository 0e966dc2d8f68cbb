import random
import re

import pytest

from tests.support import create_df, collect_sorted_rows
from tests.test_plans import explain_plan
from tillhouse.operators import numbering, skew
from tillhouse.operators.versions import (
    backdate_initial_versions,
    lookup_as_of,
    merge_versions,
    build_version_history,
)
from tillhouse.plans.dimensions import build_dimension_history
from tillhouse.schema import DIM_USER, ODS_USER, OPEN_END_DATE
from tillhouse.sources.raw import RawTables

STATE_SCHEMA = "id bigint, city string, dt string"
VERSION_SCHEMA = "sk bigint, id bigint, city string, start_date string, end_date string, is_current tinyint"
COLUMNS = ("sk", "id", "city", "start_date", "end_date", "is_current")
DAYS = D1, D2, D3, D4 = "2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"


@pytest.fixture
def merge(spark):
    def run_merge(existing_versions, states):
        start_date = min(state[-1] for state in states)
        merged_df = merge_versions(
            create_df(spark, VERSION_SCHEMA, existing_versions),
            create_df(spark, STATE_SCHEMA, states),
            "id",
            "sk",
            start_date,
        )
        return collect_sorted_rows(merged_df, *COLUMNS)

    return run_merge


@pytest.mark.parametrize(
    "batches",
    [[[D1], [D2], [D3], [D4]], [[D1], [D2, D3, D4], [D2, D3, D4]], [[D1, D2], DAYS]],
)
def test_incremental_merge_matches_full_rebuild(spark, merge, batches):
    rng = random.Random(0)
    states = [
        (key, rng.choice([None, "", "a", "A"]), day)
        for day in DAYS
        for key in rng.sample(range(30), 18)
    ]
    versions = []
    for days in batches:
        versions = merge(versions, [state for state in states if state[-1] in days])
    assert versions == collect_sorted_rows(
        build_version_history(create_df(spark, STATE_SCHEMA, states), "id", "sk"),
        *COLUMNS,
    )


def test_same_day_change_updates_version_and_preserves_surrogate_key(merge):
    versions = [(1, 10, "a", D1, D2, 0), (7, 10, "b", D2, OPEN_END_DATE, 1)]
    assert merge(versions, [(10, "c", D2), (5, None, D2)]) == [
        (1, 10, "a", D1, D2, 0),
        (7, 10, "c", D2, OPEN_END_DATE, 1),
        (8, 5, None, D2, OPEN_END_DATE, 1),
    ]


def test_initial_load_duplicates_keep_surrogate_keys_but_only_one_stays_current(merge):
    versions = [
        (sk, key, "a", D1, OPEN_END_DATE, 1)
        for sk, key in enumerate([None, None, 10, 10], 1)
    ]
    assert merge(versions, [(10, "a", D2)]) == [
        *versions[:2],
        (3, 10, "a", D1, D1, 0),
        versions[3],
    ]


def test_as_of_lookup_uses_half_open_intervals_and_backdates_only_initial_load(spark):
    versions = [
        (1, 10, "a", D2, D3, 0),
        (2, 10, "b", D3, OPEN_END_DATE, 1),
        (3, 20, "c", D3, OPEN_END_DATE, 1),
    ]
    versions_df = create_df(spark, VERSION_SCHEMA, versions)
    facts_df = create_df(
        spark,
        "id bigint, dt string",
        [(10, D1), (10, D2), (10, D3), (20, D2), (None, D3)],
    )
    assert collect_sorted_rows(lookup_as_of(facts_df, versions_df, "id", "sk")) == [
        (10, D2, 1),
        (10, D3, 2),
    ]
    assert collect_sorted_rows(
        lookup_as_of(facts_df, backdate_initial_versions(versions_df, D2), "id", "sk")
    ) == [(10, D1, 1), (10, D2, 1), (10, D3, 2)]


def test_as_of_lookup_handles_short_and_long_validity_intervals(spark):
    start_dates = ["2021-11-30", "2021-12-01", "2023-06-15", "2023-06-16", "2024-01-31"]
    intervals = zip(start_dates, [*start_dates[1:], OPEN_END_DATE])
    versions_df = create_df(
        spark,
        VERSION_SCHEMA,
        [(sk, 10, None, *interval, 0) for sk, interval in enumerate(intervals, 1)],
    )
    days = [
        "1970-01-01",
        "2021-11-29",
        *start_dates,
        "2022-07-04",
        "2023-06-14",
        "2024-01-30",
        "2030-01-01",
    ]
    matched_df = lookup_as_of(
        create_df(spark, "id bigint, dt string", [(10, day) for day in days]),
        versions_df,
        "id",
        "sk",
    )
    assert collect_sorted_rows(matched_df, "dt", "sk") == sorted(
        (day, sum(start <= day for start in start_dates)) for day in days[2:]
    )


def test_history_build_shuffles_once_and_pre_aggregates_hot_keys(spark, monkeypatch):
    raw_rows = [
        (user_id, "name", 1, f"city {n % 7}", None, None, DAYS[n % 4])
        for user_id in (None, 1)
        for n in range(80)
    ]
    raw_rows += [
        (2, "name", 1, city, None, None, day) for city, day in zip("aaba", DAYS)
    ]
    raw = RawTables(lambda _: create_df(spark, ODS_USER.schema, raw_rows))
    plans = []
    original_sorted_ranges = numbering.sorted_ranges

    def capture_plan(df, order):
        plans.append(explain_plan(df))
        return original_sorted_ranges(df, order)

    monkeypatch.setattr(numbering, "sorted_ranges", capture_plan)
    expected = [(1, 1, "city 6", D1), (2, 2, "a", D1), (3, 2, "b", D3), (4, 2, "a", D4)]
    for hot_key_rows, expected_shuffles in ((500_000, 1), (50, 2)):
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
        assert (
            collect_sorted_rows(
                build_dimension_history(DIM_USER, raw),
                "user_sk",
                "user_id",
                "city",
                "start_date",
            )
            == expected
        )
        assert len(re.findall(r"\) Exchange", plans[-1])) == expected_shuffles
