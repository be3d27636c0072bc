import pytest

from skyledger.cli import build_parser, main
from skyledger.cli.ingest import API_KEY_ENV_VAR
from skyledger.cli.live import VIEWS
from skyledger.schemas import NAME_RULE_SCHEMA
from tests.builders import make_fetch_log, make_df, make_response


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding @ to the test's temp directory, and return stdout with spaces removed."""
    make_fetch_log(
        spark,
        [(200, make_response("Marrakech", 26.5)), (200, make_response("Fès", 14.5))],
    ).write.parquet(f"{tmp_path}/log")

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_fetch_log_to_stored_and_live_boards_end_to_end(run):
    run("publish --log @log --topic @topic")
    assert "|Marrakech|26.5|" in run(
        "archive --topic @topic --folder @csv --progress @progress --once"
    )
    assert "|stored|3|Marrakesh|" in run(
        "board --state @board --database cli --folder @csv"
    )
    assert "|2|2|2|2|2|2|" in run("register --folder @csv --database cli")
    assert "|stored|1|Fès|Temperature|14.5|" in run(
        "board --database cli --watch Fès --row-cap all --series"
    )
    run("follow board --topic @topic --state @board --once")
    assert "|live|3|Marrakesh|" in run("board --state @board --database cli")


def test_multi_format_archive_and_board_with_custom_name_rules(spark, run, tmp_path):
    run("publish --log @log --topic @topic")
    run(
        "archive --topic @topic --folder @files --progress @progress --format csv orc --once --quiet"
    )
    assert spark.read.orc(f"{tmp_path}/files/orc").count() == 2
    make_df(spark, [(1, "equals", "fès", "Fez")], NAME_RULE_SCHEMA).write.parquet(
        f"{tmp_path}/rules"
    )
    assert "|stored|1|Fez|" in run(
        "board --database absent --folder @files/csv --rules @rules --watch Fez"
    )


def test_store_and_archive_maintenance_commands(run):
    assert "|26.5|2|" in run(
        "store --log @log --topic @topic --folder @csv --progress @progress --database stored"
    )
    run("pack --folder @csv --into @data/archive_files.parquet")
    assert "|usable|" in run("run archive_file_audit --data @data")
    assert "added2rows" in run("compact --folder @csv --into @compacted")
    assert "|Fès|2024-04-15|1|" in run("summarize --folder @csv --into @summary")
    assert "inserted2readings" in run("backfill --topic @topic --into @managed")
    assert "|Fès|summary|1|1|" in run("expire --into @managed --before 2024-05-01")


def test_send_and_observe_commands_process_fetch_log(run):
    assert "|2|1|Casablanca|Fès|14.5|" in run(
        "send --log @log --topic @topic --state @sent --once"
    )
    assert "loaded0fetches" in run("observe --log @log --into @observations")


def test_run_command_writes_job_output(spark, run, awkward_dir, tmp_path):
    run(f"run newest_readings --data {awkward_dir} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 500


def test_at_option_overrides_as_of_time_for_supported_jobs(run, awkward_dir):
    assert "|Fès|NULL|NULL|" in run(
        f"run stale_cities --data {awkward_dir} --at 1950-01-01 --rows 100"
    )
    with pytest.raises(SystemExit, match="takes no --at"):
        run(f"run heat_spells --data {awkward_dir} --at 2024-04-01")


def test_every_view_can_be_shown_before_its_first_batch(run):
    assert all(run(f"show {view} --state @{view}").startswith("+-") for view in VIEWS)


def test_poll_requires_api_key(run, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        run(
            "poll --endpoint https://api.weather.example/current --topic @topic --log @polled --once"
        )


def test_live_views_refresh_every_ten_seconds_by_default():
    assert (
        build_parser()
        .parse_args("follow board --topic topic --state state".split())
        .trigger
        == "10 seconds"
    )


def test_invalid_topic_uri_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args("tail --topic kafka://broker".split())
    assert "expected kafka://host:port/topic" in capsys.readouterr().err
