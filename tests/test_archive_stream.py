from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.sources.archive_folder import ArchiveFolder
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.archive import ArchiveSink, run_archive, start_archive
from skyledger.streaming.running import DRAIN_TRIGGER, await_all
from tests.builders import messages, payload
from tests.comparison import assert_same_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic, (a)"))


def test_archives_messages_exactly_once_across_restarts(spark, topic, tmp_path):
    sink = ArchiveSink(
        str(tmp_path / "archive"), str(tmp_path / "progress"), trigger=DRAIN_TRIGGER
    )
    row_counts = []
    for payloads in ([payload(), payload()], [payload(), None], []):
        topic.deliver(messages(spark, payloads))
        run_archive(topic.stream(spark), [sink], console_trigger=None)
        row_counts.append(sink.read(spark).count())
    assert row_counts == [2, 4, 4]
    lines = sorted(
        line
        for path in Path(sink.folder).glob("part-*.csv")
        for line in path.read_text().splitlines()
    )
    assert (
        lines
        == [",,,,"] + ["Rabat,20.5,70,2024-04-15 10:00:00,2024-04-15T10:00:00.000Z"] * 3
    )

    (Path(sink.folder) / "part-of-a-lost-task.csv").write_text(lines[-1])
    assert ArchiveFolder(spark, sink.folder).read().count() == 4


def test_special_characters_round_trip_through_csv_archive(spark, topic):
    # These city names are synthetic test data.
    city_names = [
        "".join(characters) for characters in product('é,"\\ \n\r#', repeat=3)
    ]
    topic.deliver(messages(spark, [payload(name) for name in city_names]))
    sink = ArchiveSink.for_one_run(spark)
    run_archive(topic.stream(spark), [sink], console_trigger=None)
    assert_same_rows(
        sink.read(spark).select("city_name"),
        [(name.strip() or None,) for name in city_names],
    )


def test_rejects_stream_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern characters"):
        FolderTopic(str(tmp_path / "topic [a]")).stream(spark)


def test_console_output_is_not_truncated(spark, topic, capsys):
    long_name = "A name that is much longer than the twenty characters of a cut cell"
    topic.deliver(messages(spark, [payload(long_name)]))
    run_archive(topic.stream(spark), [], console_trigger=DRAIN_TRIGGER)
    assert long_name in capsys.readouterr().out


def test_sink_failure_stops_all_queries(spark, topic, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    topic.deliver(messages(spark, [payload()]))
    healthy_queries = start_archive(
        topic.stream(spark),
        [ArchiveSink(str(tmp_path / "archive"), str(tmp_path / "progress"))],
    )
    failing_query = (
        topic.stream(spark)
        .writeStream.foreachBatch(fail_batch)
        .start(checkpointLocation=str(tmp_path / "failing"))
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all([*healthy_queries, failing_query])
    assert spark.streams.active == []
