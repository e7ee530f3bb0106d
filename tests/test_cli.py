import pytest

from tests.awkward import write_tables
from tests.building import (
    write_raw_file,
    demand_response,
    energy,
    weather,
    weather_response,
)
from thermogrid import queries
from thermogrid.cli import main
from thermogrid.sources.schemas import TABLE_SCHEMAS

DATES = ["2026-03-01", "2026-03-02"]


@pytest.fixture
def tables(tmp_path) -> str:
    rows_by_table = {
        "city_list": [{"city": "Ash", "lat": 0.0, "lon": 0.0}],
        "region_map": [{"city": "Ash", "region_id": "N"}],
        "weather_payloads": [
            weather_response("Ash", [date], [50], fetch_id=n)
            for n, date in enumerate(DATES)
        ],
        "demand_payloads": [
            demand_response("N", date, [4321], fetch_id=n)
            for n, date in enumerate(DATES)
        ],
    }
    tuples_by_table = {
        name: [tuple(map(row.get, TABLE_SCHEMAS[name])) for row in rows]
        for name, rows in rows_by_table.items()
    }
    return write_tables(tmp_path / "tables", tuples_by_table)


def test_end_to_end_from_ingest_to_sql(lake, tables, capsys):
    def run_cli(command: str, *args: str) -> str:
        assert main([command, "--lake", lake.root, *args]) == 0
        return capsys.readouterr().out

    date_range_args = ("--start", DATES[0], "--end", DATES[1])
    assert '"status":"SUCCESS"' in run_cli(
        "ingest", "--tables", tables, "--start", DATES[0], "--end", DATES[0]
    )
    backfill_output = run_cli("backfill", "daily", "--tables", tables, *date_range_args)
    assert DATES[1] in backfill_output and DATES[0] not in backfill_output
    run_cli("watch")
    assert "8642.0" in run_cli("sql", "SELECT sum(avg_demand_mwh) FROM city_days")
    assert "|03 " in run_cli(
        "sql",
        "--table-name",
        "grid.days",
        "SELECT month FROM grid.days WHERE date = '2026-03-02'",
    )
    assert "SUCCESS" in run_cli("runs", DATES[0])


def test_failures_set_the_exit_status(lake, tables, capsys):
    single_day_args = [
        "--lake",
        lake.root,
        "--start",
        "2020-01-01",
        "--end",
        "2020-01-01",
    ]
    assert main(["report", "--lake", lake.root]) == 1
    assert main(["ingest", "--tables", tables, *single_day_args]) == 1
    with pytest.raises(SystemExit, match="2"):
        main(["curate", *single_day_args, "--end", "2019-12-31"])

    write_raw_file(
        lake, "weather", "2020-01-01", [weather("Ash", "2020-01-01", -999.0)]
    )
    write_raw_file(lake, "energy", "2020-01-01", [energy("Ash", "2020-01-01", 1.0)])
    assert main(["curate", *single_day_args]) == 1
    assert "-999.0" in capsys.readouterr().out


def test_queries_can_be_listed_and_saved(spark, tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert set(queries.get_all_queries()) <= set(capsys.readouterr().out.split())
    assert (
        main(
            [
                "query",
                "site_dimension",
                "--tables",
                tables,
                "--output",
                str(tmp_path / "sites"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "sites")).count() == 1
