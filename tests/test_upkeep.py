"""Maintenance jobs are idempotent and do not modify their input."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from skyledger.plans.upkeep import from_files
from skyledger.plans.upkeep.cleaning import clean_archive
from skyledger.plans.upkeep.from_files import CompactedArchive, DailySummary
from skyledger.plans.upkeep.managed_archive import ManagedArchive
from skyledger.plans.upkeep.repeats import write_deduplicated
from skyledger.sources.archive_folder import ArchiveFolder
from tests.builders import messages, payload, readings, write_files
from tests.comparison import assert_same_rows

MARCH_ROW = ("Rabat", 10.0, None, "2024-03-05 10:00:00", None)
APRIL_ROW = ("Rabat", 20.0, 70, "2024-04-05 10:00:00", None)
NULL_TIMESTAMP_ROW = ("Rabat", 30.0, 70, None, None)


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


@pytest.fixture
def archive(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    readings(
        spark, [MARCH_ROW, MARCH_ROW, APRIL_ROW, NULL_TIMESTAMP_ROW]
    ).write.parquet(source_dir)
    original_contents = read_folder_contents(source_dir)
    managed_archive = ManagedArchive(spark, str(tmp_path / "copy"))
    managed_archive.start_from(source_dir)
    yield managed_archive
    assert read_folder_contents(source_dir) == original_contents


def test_compaction_ingests_each_file_once_and_writes_one_file_per_date(
    spark, tmp_path
):
    files = {
        f"part-{i}.csv": f"Rabat,1,2,2024-03-0{1 + i % 2} 10:00:00,\n,,,,\n"
        for i in range(20)
    }
    source_dir = write_files(tmp_path / "csv", files)
    compacted = CompactedArchive(spark, str(tmp_path / "table"))
    original_contents = read_folder_contents(source_dir)
    assert [compacted.refresh(ArchiveFolder(spark, source_dir)) for _ in range(2)] == [
        40,
        0,
    ]
    assert len(list(tmp_path.glob("table/data/*/local_date=*/*.parquet"))) == 3
    assert read_folder_contents(source_dir) == original_contents

    write_files(tmp_path / "csv", {"part-late.csv": files["part-0.csv"]})
    os.utime(f"{source_dir}/part-late.csv", (1000, 1000))
    assert compacted.refresh(ArchiveFolder(spark, source_dir)) == 2
    write_files(tmp_path / "csv", {"part-narrow.csv": "Rabat,1"})
    assert compacted.refresh(ArchiveFolder(spark, source_dir)) == 0
    assert compacted.read().count() == 42


def test_compaction_does_not_commit_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_with_event_time = from_files.with_event_time
    monkeypatch.setattr(
        from_files, "with_event_time", lambda df: original_with_event_time(df).dropna()
    )
    source_dir = write_files(
        tmp_path / "csv", {"part-0.csv": "Rabat,1,2,2024-03-01 10:00:00,x\n,,,,\n"}
    )
    compacted = CompactedArchive(spark, str(tmp_path / "table"))
    with pytest.raises(RuntimeError, match="wrote 1 rows"):
        compacted.refresh(ArchiveFolder(spark, source_dir))
    assert compacted.read().count() == 0


def test_daily_summary_merges_late_readings_and_ingests_each_file_once(spark, tmp_path):
    csv_text = "Rabat,14,2,2024-03-05 23:00:00,\nFès,5,2,2024-03-06 00:00:00,"
    source_dir = write_files(tmp_path / "csv", {"part-0.csv": csv_text})
    for _ in range(2):
        summary = DailySummary(spark, str(tmp_path / "summary"))
        summary.seed(readings(spark, [MARCH_ROW]))
        summary.refresh(ArchiveFolder(spark, source_dir))
    expected = [
        ("Rabat", date(2024, 3, 5), 2, 10.0, 14.0, 12.0),
        ("Fès", date(2024, 3, 6), 1, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(summary.read(), expected)


def test_backfill_inserts_a_missing_reading_once(spark, archive):
    missing_row = ("Fès", None, 1, "2024-04-05 11:00:00")
    messages_df = messages(
        spark,
        [
            payload(*MARCH_ROW[:4]),
            payload(" Rabat ", *APRIL_ROW[1:4]),
            payload(*missing_row),
            payload(*missing_row),
        ],
    )
    expected_inserts = [(*missing_row, "2024-04-05T11:00:00.000Z")]
    assert_same_rows(archive.backfill(messages_df), expected_inserts)
    assert archive.backfill(messages_df).collect() == []
    assert_same_rows(
        archive.raw_readings(),
        [MARCH_ROW, MARCH_ROW, APRIL_ROW, NULL_TIMESTAMP_ROW, *expected_inserts],
    )


def test_expired_readings_are_counted_once_after_rerun_and_backfill(spark, archive):
    archive.expire(datetime(2024, 4, 1))
    snapshot_version = archive.store.snapshot().number
    archive.expire(datetime(2024, 4, 1))
    assert archive.store.snapshot().number == snapshot_version
    assert archive.backfill(messages(spark, [payload(*MARCH_ROW[:4])])).collect() == []
    assert_same_rows(archive.raw_readings(), [APRIL_ROW, NULL_TIMESTAMP_ROW])
    assert_same_rows(
        archive.tiers().select("tier", "kept_rows", "readings"),
        [("summary", 1, 2), ("raw", 2, 2)],
    )


def test_deduplication_accounts_for_every_row(spark, tmp_path):
    conflicting_row = ("Rabat", 10.0, 5, MARCH_ROW[3], None)
    output = write_deduplicated(
        readings(
            spark,
            [MARCH_ROW, conflicting_row, APRIL_ROW, APRIL_ROW, NULL_TIMESTAMP_ROW],
        ),
        str(tmp_path),
    )
    assert_same_rows(
        output.read("readings"), [(*conflicting_row, 2, True), (*APRIL_ROW, 2, False)]
    )
    assert_same_rows(output.read("set_aside"), [NULL_TIMESTAMP_ROW])


def test_cleaning_normalizes_city_names_converts_units_and_drops_invalid_rows(spark):
    local_time = "2024-03-05 10:00:00"
    usable_rows = [
        ("Marrakech", 20.0, 40, local_time),
        (" MARRAKESH", 295.15, 255, local_time),
        ("Fès", -999.0, 60, local_time),
    ]
    invalid_rows = [
        ("Rabat", 25.0, 50, local_time),
        (" ", 1.0, 1, local_time),
        ("Fès", None, -1, local_time),
        NULL_TIMESTAMP_ROW,
    ]
    dst_gap_row = ("Fès", 1.0, 1, "2024-04-14 02:30:00")
    utc_time = datetime(2024, 3, 5, 9)
    expected = [
        ("Marrakesh", utc_time, "ok", 21.0, 40.0, 2),
        ("Fès", utc_time, "ok", None, 60.0, 1),
    ]
    assert_same_rows(
        clean_archive(readings(spark, [*usable_rows, *invalid_rows, dst_gap_row])),
        expected,
    )
