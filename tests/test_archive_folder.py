import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PythonException

from skyledger.plans.archive.reading import count_table
from skyledger.plans.boards import serving
from skyledger.schemas import ARCHIVE_COLUMNS, PACKED_FILE_SCHEMA
from skyledger.session import session_settings
from skyledger.sources import tables
from skyledger.sources.archive_folder import (
    WHOLE_FILE_BYTES,
    ArchiveFolder,
    pack_folder,
)
from skyledger.sources.catalog import (
    load_history,
    register_archive_table,
    temporary_table,
)
from skyledger.sources.filesystem import Folder
from skyledger.sources.packed_files import (
    PackedFiles,
    restore_archive_folder,
    unpack_files,
)
from tests.builders import START_TIME, make_df, readings, write_files
from tests.comparison import assert_same_rows, recorded_task_counts

CSV_LINE = "Rabat,20.5,70,2024-01-15 10:00:00,2024-01-15T10:00:00.000Z"
PARSED_ROW = ("Rabat", 20.5, 70, "2024-01-15 10:00:00", "2024-01-15T10:00:00.000Z")
# The files with too few columns, no content or invalid UTF-8 are synthetic test data.
FILES = {
    "part-a.csv": f"short,1\r\n\r\n{CSV_LINE}\r\n,,,,\r\n",
    "part-b [x]+%20.csv": f"{CSV_LINE},sixth",
    "part-c.csv": '"a,b,c",20.5,70\n',
    "part-d.csv": "",
    "part-e.csv": CSV_LINE.replace("Rabat", '"Rabat, \\"MA\\""') + "\n",
    "part-0.csv": CSV_LINE.encode() + b"\n\xff\xfe\n",
    "other.csv": CSV_LINE,
    "_hidden.csv": CSV_LINE,
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "archive [1]", FILES)


def count_rows_per_file(df):
    return Counter(row.file_name for row in df.collect())


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 70, 0])
def test_skips_invalid_files_entirely_regardless_of_size(
    spark, folder, whole_file_bytes
):
    expected = [
        ("part-a.csv", "short", 1.0, None, None, None),
        ("part-a.csv", *PARSED_ROW),
        ("part-a.csv", None, None, None, None, None),
        ("part-b [x]+%20.csv", *PARSED_ROW),
        ("part-e.csv", 'Rabat, "MA"', *PARSED_ROW[1:]),
    ]
    assert_same_rows(ArchiveFolder(spark, folder, whole_file_bytes).read(), expected)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_handles_line_endings_and_bom_regardless_of_file_size(
    spark, tmp_path, whole_file_bytes
):
    files = {
        "part-cut.csv": "Fes,1,2,t,\r",
        "part-marked.csv": "\ufeffFes,1,2,t,d\r\n\r\n",
    }
    df = ArchiveFolder(spark, write_files(tmp_path, files), whole_file_bytes).read()
    assert_same_rows(
        df.drop("file_name"), [("Fes", 1.0, 2, "t", None), ("Fes", 1.0, 2, "t", "d")]
    )


def test_malformed_numbers_are_null_in_folder_and_table_reads(spark, tmp_path):
    cases = {
        "72F,4.0": (None, None),
        "12d,٤": (None, None),
        "0x1p3,3000000000": (None, None),
        "-.5E1,+7": (-5.0, 7),
    }
    folder = write_files(
        tmp_path, {"part-a.csv": "".join(f"Fes,{text},t,d\n" for text in cases)}
    )
    table_df = spark.table(
        register_archive_table(spark, folder, "registered", "numbers")
    )
    for df in (ArchiveFolder(spark, folder).read(), table_df):
        assert_same_rows(df.select("temperature", "humidity"), list(cases.values()))


def test_table_includes_all_visible_files_regardless_of_extension(spark, tmp_path):
    names = [
        "export.csv.gz",
        "old.bz2",
        "a.ZST",
        "a=b.csv",
        "no ending",
        "_a=b.csv",
        "_metadata",
        "_a=b.gz",
        ".b.gz",
    ]
    folder = write_files(tmp_path, {name: f"{name},1\r\n\n" for name in names})
    table_df = spark.table(
        register_archive_table(spark, folder, "registered", "endings")
    )
    assert_same_rows(
        table_df,
        [(name, 1.0, None, None, None) for name in names if name[0] not in "._"],
    )


def test_replaces_existing_external_table_without_deleting_files(spark, tmp_path):
    folder = write_files(tmp_path, {"part-a.csv": CSV_LINE})
    spark.catalog.createTable("default.earlier", folder, "text")
    assert_same_rows(
        spark.table(register_archive_table(spark, folder, "default", "earlier")),
        [PARSED_ROW],
    )


def test_stored_board_selects_files_from_full_archive(spark, awkward_dir, monkeypatch):
    opened_paths = []
    monkeypatch.setattr(
        serving,
        "ArchiveFolder",
        lambda _, path: opened_paths.append(path) or ArchiveFolder(spark, path),
    )
    serving.stored_board_from_files(spark, awkward_dir)
    assert (
        len(Folder(spark, *opened_paths).names())
        == tables.archive_files(spark, awkward_dir).count()
        > 300
    )


def test_read_last_limit_counts_empty_files_and_files_with_too_few_columns(
    spark, folder
):
    archive = ArchiveFolder(spark, folder)
    assert count_rows_per_file(archive.read_last(3)) == {"part-e.csv": 1}
    assert count_rows_per_file(archive.read_last(4)) == {
        "part-e.csv": 1,
        "part-b [x]+%20.csv": 1,
    }


def test_read_last_by_modification_time_breaks_ties_by_name(spark, folder):
    mtimes = dict.fromkeys(FILES, 1000) | {
        "part-d.csv": 3000,
        "part-a.csv": 2000,
        "part-b [x]+%20.csv": 2000,
    }
    for name, mtime in mtimes.items():
        os.utime(f"{folder}/{name}", (mtime, mtime))
    assert count_rows_per_file(
        ArchiveFolder(spark, folder).read_last(2, by="modified")
    ) == {"part-b [x]+%20.csv": 1}


@pytest.mark.parametrize("name", ["missing", "."])
def test_missing_or_empty_folder_returns_empty_df_with_expected_columns(
    spark, tmp_path, name
):
    archive = ArchiveFolder(spark, str(tmp_path / name))
    for df in (archive.read(), archive.read_last()):
        assert (df.columns, df.collect()) == (["file_name", *ARCHIVE_COLUMNS], [])


def test_table_discovers_new_files_and_registration_is_idempotent(spark, tmp_path):
    folder = write_files(
        tmp_path / "it's here",
        {"part-a.csv": CSV_LINE, "export.txt": "narrow", ".draft": CSV_LINE},
    )
    table_name = register_archive_table(spark, folder, "registered", "readings")
    assert count_table(spark, table_name).first() == (2, 2, 1, 1, 1, 1)
    write_files(tmp_path / "it's here", {"part-b.csv": ",,,,"})
    assert count_table(spark, table_name).first().row_count == 3
    assert register_archive_table(spark, folder, "registered", "readings") == table_name
    assert count_table(spark, table_name).first().row_count == 3


def test_many_small_files_are_listed_once_per_raw_table_and_counted_in_few_tasks(
    spark, tmp_path
):
    folder = write_files(tmp_path, {f"part-{i}.csv": CSV_LINE for i in range(640)})
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    spark.catalog.clearCache()
    initial_count = files_discovered.getCount()
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ), recorded_task_counts(spark) as task_counts:
        assert (
            count_table(
                spark, register_archive_table(spark, folder, "registered", "many")
            )
            .first()
            .row_count
            == 640
        )
    assert (files_discovered.getCount() - initial_count, max(task_counts)) == (
        2 * 640,
        1,
    )


def test_cached_table_reflects_new_files_and_location_change_from_another_session(
    spark, tmp_path
):
    table_name = register_archive_table(
        spark,
        write_files(tmp_path / "a %20+", {"part-a.csv": CSV_LINE}),
        "registered",
        "kept",
    )
    spark.catalog.cacheTable(table_name)
    assert count_table(spark, table_name).first().row_count == 1
    write_files(tmp_path / "a %20+", {"part-b.csv": CSV_LINE, "export.gz": CSV_LINE})
    assert count_table(spark, table_name).first().row_count == 3
    register_archive_table(
        spark.newSession(),
        write_files(tmp_path / "b", {"part-c.csv": CSV_LINE}),
        "registered",
        "kept",
    )
    assert count_table(spark, table_name).first().row_count == 1


@pytest.mark.parametrize("blank_lines", [0, 100_000])
def test_table_parses_small_and_large_files_consistently(spark, tmp_path, blank_lines):
    # The malformed CSV content is synthetic test data.
    content = (
        '\ufeffFes,1\r"a,\\"b",2\r\n \t\n,,,,\n\ufeffc\uffffd,3,4,t,d,x\n"cut,5\n'.encode()
        + b"e\xff,6"
    )
    folder = write_files(tmp_path, {"part-a.csv": content + b"\n" * blank_lines})
    table_df = spark.table(register_archive_table(spark, folder, "registered", "sizes"))
    expected = [
        ("Fes", 1.0),
        ('a,"b', 2.0),
        (),
        ("\ufeffc\uffffd", 3.0, 4, "t", "d"),
        ("cut,5",),
        ("e\ufffd", 6.0),
    ]
    assert_same_rows(table_df, readings(spark, expected))


def test_managed_table_is_not_replaced(spark, folder):
    readings(spark, [PARSED_ROW]).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_archive_table(spark, folder, "default", "precious")
    assert spark.table("default.precious").count() == 1


def test_history_falls_back_to_files_on_missing_table_or_schema_mismatch(spark, folder):
    with temporary_table(spark.range(3)) as incompatible_table:
        for table_name in (incompatible_table, "no_database.no_table"):
            history = load_history(
                spark, table_name, ArchiveFolder(spark, folder), file_cap=None
            )
            assert (history.origin, history.rows.count()) == ("files", 5)


def test_history_applies_row_limit_unless_disabled(spark):
    with temporary_table(readings(spark, [PARSED_ROW] * 5)) as table_name:
        assert [
            load_history(spark, table_name, row_cap=limit).rows.count()
            for limit in (2, None)
        ] == [2, 5]


@pytest.mark.parametrize("by", ["name", "modified"])
def test_read_last_matches_for_packed_and_unpacked_archives(spark, awkward_dir, by):
    packed = PackedFiles(tables.archive_files(spark, awkward_dir))
    unpacked = ArchiveFolder(spark, restore_archive_folder(spark, awkward_dir))
    assert_same_rows(unpacked.read_last(40, by), packed.read_last(40, by))


def test_unpack_and_pack_round_trip_visible_non_empty_files(spark, awkward_dir):
    visible_files_df = tables.archive_files(spark, awkward_dir).filter(
        "file_text <> '' AND file_name NOT RLIKE '^[._]'"
    )
    assert_same_rows(
        pack_folder(spark, restore_archive_folder(spark, awkward_dir)), visible_files_df
    )


def test_unpack_restores_content_and_modification_time(spark, tmp_path):
    files = [
        ("part-é 1.csv", START_TIME, "a\r\nⴰ"),
        ("_empty.gz", START_TIME - timedelta(days=9), ""),
    ]
    target_dir = tmp_path / "restored files"
    assert unpack_files(make_df(spark, files, PACKED_FILE_SCHEMA), str(target_dir)) == 2
    restored = {
        (path.name, path.stat().st_mtime, path.read_bytes().decode())
        for path in target_dir.iterdir()
    }
    assert restored == {
        (name, modified.timestamp(), text) for name, modified, text in files
    }


def test_unpack_is_idempotent_and_does_not_overwrite(spark, tmp_path):
    folder = write_files(tmp_path, {"part-a.csv": CSV_LINE})
    assert (
        unpack_files(
            make_df(spark, [("part-a.csv", START_TIME, CSV_LINE)], PACKED_FILE_SCHEMA),
            folder,
        )
        == 1
    )
    with pytest.raises(PythonException, match="exists with other content"):
        unpack_files(
            make_df(spark, [("part-a.csv", START_TIME, "other")], PACKED_FILE_SCHEMA),
            folder,
        )
    assert (tmp_path / "part-a.csv").read_text() == CSV_LINE


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain file name"):
        unpack_files(
            make_df(
                spark, [("../outside.csv", START_TIME, CSV_LINE)], PACKED_FILE_SCHEMA
            ),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside.csv").exists()
