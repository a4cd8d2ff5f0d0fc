"""End-to-end CLI tests, from landing files to a stored report."""

import shutil

import pytest

from tests.compare import assert_rows_equal
from tests.deliveries import ALL_FEEDS, FIRST_NIGHT, SECOND_NIGHT, write_landing_files
from viewlake.cli import main
from viewlake.loads.totals import DAILY_TOTALS
from viewlake.schemas import BOOK_FEED, BOOKS, MOVIE_FEED, REVIEWS, STREAMS, USER_FEED
from viewlake.streaming import ingest


def test_ingest_totals_report_and_export(spark, warehouse, tmp_path, capsys):
    for delivery_date in (FIRST_NIGHT, SECOND_NIGHT):
        write_landing_files(tmp_path, delivery_date, streams=ALL_FEEDS["streams"])
    main(["stream", "ingest", str(tmp_path), warehouse.root])
    assert warehouse.read(STREAMS).count() == 16

    main(["totals", warehouse.root, str(FIRST_NIGHT)])
    assert_rows_equal(warehouse.read(DAILY_TOTALS).groupBy().sum("sessions"), [(8,)])

    parameters = ["title=Alpha", "outage=2021-12-25T11:00/2021-12-25T12:30"]
    output_path = str(tmp_path / "answer")
    main(
        [
            "run",
            "outage_affected_users",
            warehouse.root,
            *parameters,
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_path), [(2,)])

    main(["export", warehouse.root, "jdbc:derby:memory:command;create=true"])
    assert "streams|       16|" in capsys.readouterr().out


def test_sql_command_queries_warehouse_tables(odd_dir, warehouse, capsys):
    command = ["sql", warehouse.root, "SELECT count(*) AS n FROM outages"]
    with pytest.raises(SystemExit, match="is no warehouse"):
        main(command)
    main(["outages", odd_dir, warehouse.root])
    main(command)
    assert "|60 |" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("parameter", "message"),
    [("year=2021", "no parameter 'year'"), ("month=december", "cannot read month")],
)
def test_rejects_invalid_parameter(odd_dir, parameter, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "half_watched_users", odd_dir, parameter])


def test_missing_landing_folder_raises_instead_of_loading_nothing(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        main(["load", str(tmp_path / "missing"), warehouse.root])
