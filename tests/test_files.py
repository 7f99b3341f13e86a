"""Tests for folder operations, small text file I/O and per-scan Spark settings."""

import pytest

from tests.builders import write_landing_file
from tillhouse.session import read_with_settings
from tillhouse.sources.files import Folder

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("scheme", ["file", "hdfs"])
def test_write_text_overwrites_with_local_or_hdfs_rename(spark, tmp_path, scheme):
    folder = Folder(spark, str(tmp_path))
    folder.uri = f"{scheme}:{tmp_path}"
    assert folder.read_text("note") is None
    for text in ("first", "Zoë"):
        folder.write_text("note", text)
        assert folder.read_text("note") == text
    assert [path.name for path in tmp_path.glob("note*")] == ["note"]


def test_glob_treats_wildcards_in_folder_path_as_literals(spark, tmp_path):
    write_landing_file(tmp_path / "shop [1]", "a.csv", "")
    write_landing_file(tmp_path / "shop 1", "b.csv", "")
    assert Folder(spark, str(tmp_path / "shop [1]")).glob("*.csv") == ["a.csv"]


def test_make_own_raises_if_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_own()


def test_scan_settings_apply_unless_overridden_by_session(spark, tmp_path, configure):
    def count_partitions() -> int:
        lines_df = read_with_settings(
            spark,
            {SPLIT_SETTING: 100},
            lambda session: session.read.text(str(tmp_path)),
        )
        assert lines_df.sparkSession is spark and lines_df.count() == 500
        return lines_df.rdd.getNumPartitions()

    write_landing_file(tmp_path, "lines.txt", "x\n" * 500)
    assert count_partitions() == 10
    assert spark.conf.get(SPLIT_SETTING, None) is None
    configure(SPLIT_SETTING, 500)
    assert count_partitions() == 2


def test_scan_succeeds_after_get_or_create_with_different_options(spark, tmp_path):
    session = spark.newSession()
    # Simulate how a second ``getOrCreate`` call applies its options to the existing session.
    session._jconf.setConfString("spark.executor.memory", "3g")
    write_landing_file(tmp_path, "lines.txt", "x\n")
    assert (
        read_with_settings(
            session, {}, lambda scan_session: scan_session.read.text(str(tmp_path))
        ).count()
        == 1
    )
