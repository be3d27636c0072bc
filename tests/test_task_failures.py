"""Jobs that write files produce the same result when tasks fail mid-run and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.operators.ranking import with_global_rank
from skyledger.plans.upkeep.from_files import CompactedArchive
from skyledger.sources import tables
from skyledger.sources.packed_files import PackedFiles, unpack_files
from skyledger.sources.topics import FolderTopic, replay_topic
from skyledger.streaming.archive import ArchiveSink, run_archive
from skyledger.streaming.live_state import LiveSnapshot
from skyledger.streaming.poller import publish_fetches
from tests.comparison import assert_same_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_every_fetch_is_published_and_counted_once(spark, awkward_dir, tmp_path):
    responses_df = tables.api_responses(spark, awkward_dir)
    topic = FolderTopic(str(tmp_path / "topic"))
    report = publish_fetches(fail_first_task_attempt(responses_df), topic)
    assert report.messages_sent == topic.read(spark).count() == responses_df.count()


def test_every_message_is_archived_once(spark, awkward_dir):
    retried_sink = ArchiveSink.for_one_run(spark)
    baseline_sink = ArchiveSink.for_one_run(spark)
    run_archive(
        fail_first_task_attempt(replay_topic(spark, awkward_dir)),
        [retried_sink],
        console_trigger=None,
    )
    run_archive(replay_topic(spark, awkward_dir), [baseline_sink], console_trigger=None)
    assert_same_rows(retried_sink.read(spark), baseline_sink.read(spark))


def test_live_state_does_not_double_count(spark, awkward_dir):
    retried_df = LiveSnapshot(spark).drain(
        fail_first_task_attempt(replay_topic(spark, awkward_dir))
    )
    assert_same_rows(
        retried_df, LiveSnapshot(spark).drain(replay_topic(spark, awkward_dir))
    )


def test_files_are_unpacked_and_compacted_once(spark, awkward_dir, tmp_path):
    files_df = tables.archive_files(spark, awkward_dir)
    assert unpack_files(
        fail_first_task_attempt(files_df), str(tmp_path / "csv")
    ) == len(list((tmp_path / "csv").iterdir()))
    compacted = CompactedArchive(spark, str(tmp_path / "table"))
    compacted.refresh(PackedFiles(fail_first_task_attempt(files_df)))
    assert_same_rows(compacted.read().drop("local_date"), PackedFiles(files_df).read())


def test_global_ranks_stay_unique(spark):
    ids_df = fail_first_task_attempt(spark.range(500, numPartitions=4))
    assert_same_rows(with_global_rank(ids_df, ["id"]), list(enumerate(range(500), 1)))
