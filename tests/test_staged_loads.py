"""Tests that loads from staging tables are idempotent and incremental."""

from datetime import date, datetime

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import list_parquet_files, make_df
from tests.sample import DELIVERY_DATES, write_tables
from viewlake import schemas
from viewlake.loads import monthly, totals
from viewlake.loads.audit import audit_stored_keys
from viewlake.loads.staging import FeedSettings, append_to_final
from viewlake.plans.catalog import REPORTS
from viewlake.sources.tables import StagedTables
from viewlake.sources.warehouse import Warehouse
from viewlake.statements import library_statements


def test_append_to_final_applies_feed_settings_and_is_idempotent(spark, tmp_path):
    rows = [("P1", "A", None), ("P1", None, 1.0), ("P2", "", float("nan"))]
    make_df(spark, "publisher string, name string, price double", rows).createTempView(
        "staged_books"
    )
    settings = FeedSettings(
        ["publisher"], required=["name"], replacements={"price": 9.0}
    )
    for run_id, day in (("a", 1), ("a", 1), ("b", 1), ("a", 3), ("c", 2)):
        loaded_at = datetime(2022, 1, day)
        append_to_final(
            spark,
            "staged_books",
            "final_books",
            settings,
            loaded_at,
            run_id,
            f"{tmp_path}/t",
        )
    cleaned = [("P1", "A", 9.0), ("P2", "", 9.0)]
    assert_rows_equal(
        spark.table("final_books").select("publisher", "name", "price", "loaded_at"),
        [(*row, datetime(2022, 1, day)) for row in cleaned for day in (1, 1, 2)],
    )
    assert {name[:12] for name in list_parquet_files(tmp_path / "t")} == {
        "publisher=P1",
        "publisher=P2",
    }


def test_retry_completes_partially_committed_run(spark, tmp_path):
    rows = [("A", "P1"), ("B", "P2"), ("B", "P2")]
    make_df(spark, "name string, publisher string", rows).createTempView(
        "staged_halves"
    )
    arguments = (
        FeedSettings(["publisher"], ["name"]),
        datetime(2022, 1, 1),
        "run",
        f"{tmp_path}/t",
    )
    append_to_final(spark, "staged_halves", "final_halves", *arguments)
    for path in [
        *tmp_path.glob("t/publisher=P2/part-*"),
        tmp_path / "t/_runs/run/finished",
    ]:
        path.unlink()
    append_to_final(spark, "staged_halves", "final_halves", *arguments)
    assert_rows_equal(spark.table("final_halves").select("name", "publisher"), rows)


def test_daily_totals_recompute_only_affected_titles(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_session(title, delivery_index):
        return (
            title,
            "a",
            1.0,
            "2021-12-01T10:00:00",
            None,
            DELIVERY_DATES[delivery_index],
        )

    streams = [make_session(str(i % 50), 0) for i in range(500)] + [
        make_session("7", 1)
    ]
    tables = StagedTables(spark, write_tables(tmp_path / "staging", streams=streams))
    totals.update_totals_for_delivery(tables, warehouse, DELIVERY_DATES[0])
    input_counts, original_totals = [], totals._totals
    monkeypatch.setattr(
        totals,
        "_totals",
        lambda df: input_counts.append(df.count()) or original_totals(df),
    )
    totals.update_totals_for_delivery(tables, warehouse, DELIVERY_DATES[1])
    assert input_counts == [11]
    titles_by_sessions = warehouse.read(totals.DAILY_TOTALS).groupBy("sessions").count()
    assert_rows_equal(titles_by_sessions, [(10, 49), (11, 1)])


def test_daily_totals_overwrite_only_affected_partitions(spark, tmp_path, warehouse):
    def make_session(email, day, delivery_index):
        return (
            "Alpha",
            email,
            1.0,
            f"2021-12-0{day}T10:00:00",
            None,
            DELIVERY_DATES[delivery_index],
        )

    streams = [make_session("a", day, 0) for day in (1, 2, 3)]
    streams += [
        make_session("a", 1, 1),
        make_session("b", 3, 1),
        make_session("c", 3, 2),
    ]
    tables = StagedTables(spark, write_tables(tmp_path / "staging", streams=streams))
    totals.build_totals(tables, warehouse, DELIVERY_DATES[0])
    files_before = list_parquet_files(warehouse.path(totals.DAILY_TOTALS))
    totals.update_totals_for_delivery(tables, warehouse, DELIVERY_DATES[1])
    [unchanged_file] = files_before & list_parquet_files(
        warehouse.path(totals.DAILY_TOTALS)
    )
    assert unchanged_file.startswith("start_date=2021-12-02")

    for delivery_date in (DELIVERY_DATES[1], DELIVERY_DATES[0]):
        totals.update_totals_for_delivery(tables, warehouse, delivery_date)
    daily_totals = warehouse.read(totals.DAILY_TOTALS).collect()
    assert_rows_equal(
        [(row.start_date.day, row.sessions, row.viewers) for row in daily_totals],
        [(1, 2, 1), (2, 1, 1), (3, 2, 2)],
    )


@pytest.fixture(scope="module")
def reported(spark, odd_dir):
    """Return a warehouse populated by running the monthly report on the edge-case tables."""
    warehouse = Warehouse(spark)
    monthly.monthly_report(spark, odd_dir, warehouse_dir=warehouse.root)
    return warehouse


def test_monthly_rerun_overwrites_only_target_month(spark, odd_dir, reported):
    [original] = reported.read(monthly.MONTHLY_ANSWERS).collect()
    monthly.monthly_report(spark, reported.root, month=date(2021, 11, 15))
    monthly.monthly_report(
        spark, odd_dir, nationality="Nobody", warehouse_dir=reported.root
    )
    november, december = (
        reported.read(monthly.MONTHLY_ANSWERS).orderBy("month").collect()
    )
    assert november.month == date(2021, 11, 1)
    assert original.movies > 0
    assert_rows_equal([december], [(original.asDict() | {"movies": 0}).values()])


@pytest.mark.parametrize(
    "name",
    [
        "author_audience",
        "check_unenforced_links",
        "ratings_versus_viewing",
        "usage_rollup",
    ],
)
def test_warehouse_reports_match_reference_sql(spark, odd_dir, reported, name):
    assert_matches_sql(
        REPORTS[name](spark, reported.root), library_statements()[name], odd_dir
    )


def test_audit_detects_key_violations_from_direct_writes(spark, warehouse):
    warehouse.replace(
        schemas.AUTHORS, make_df(spark, schemas.AUTHORS.ddl, zip([*"aab", None]))
    )
    child_rows = [{"author": name} for name in [*"acc", None]]
    warehouse.replace(
        schemas.NATIONALITIES, make_df(spark, schemas.NATIONALITIES.ddl, child_rows)
    )
    assert_rows_equal(
        audit_stored_keys(spark, warehouse.root).filter("bad_values > 0"),
        [
            ("authors", "name", "primary", 2, 3),
            ("nationalities", "author", "foreign", 1, 2),
        ],
    )
