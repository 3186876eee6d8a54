"""Tests for tables, file formats, the scratch directory and the serving database."""

import csv
import random
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from rosterloom.operators.upsert import KeyedTable
from rosterloom.plans import exports
from rosterloom.sources import files, scratch, tables
from rosterloom.sources.formats import INDEXED_CSV
from tests import brute_force
from tests.helpers import Stopped, assert_rows, make_df, settings

# The embedded database runs in the test process and does not open a port.
JDBC_URL = "jdbc:derby:memory:tests;create=true"


def test_readers_see_previous_version_until_commit(spark, store):
    table = store.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(make_df(spark, "n int", 1), run="first")
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(4).selectExpr("if(id = 3, raise_error('broken'), id) AS n")
        )
    staged_write = table.stage(make_df(spark, "word string", "new"))
    assert_rows(table.read(), [(1,)])

    staged_write.commit()
    assert_rows(table.read(), [("new",)])
    assert_rows(previous_df, [(1,)])
    assert table.marks() == {"run": "first"}
    assert len(table.folders()) == 1 and len(table.unused_folders()) == 2


def test_external_readers_see_latest_version_after_recovery_from_interrupted_publish(
    spark, tmp_path
):
    publish_path = tmp_path / "site" / "athletes"
    table = tables.Store(spark, tmp_path / "out", {"curated": publish_path}).table(
        "curated"
    )
    table.replace(make_df(spark, "old int", 1, 2))
    (publish_path / "_notes.txt").write_text("someone else's")

    def fail_on_second_part_file(spark, source, target):
        if "part-00001" in target and Path(target).parent == publish_path:
            raise Stopped
        files.move(spark, source, target)

    with patch.object(tables, "move", fail_on_second_part_file), pytest.raises(Stopped):
        table.replace(spark.range(2, numPartitions=2))
    assert_rows(table.read(), [(0,), (1,)])

    table.replace(make_df(spark, "new string", "a", "b"))
    for result in (
        spark.read.parquet(str(publish_path)),
        pq.read_table(publish_path),
        table.read(),
    ):
        assert_rows(result, [("a",), ("b",)])
    assert sorted(
        pq.read_table(folder).num_rows for folder in table.unused_folders()
    ) == [2, 2]

    (publish_path / "read-me.txt").write_text("someone else's")
    assert_rows(table.replace(make_df(spark, "new string")), [])
    assert [path.read_text() for path in publish_path.glob("*.txt")] == [
        "someone else's"
    ] * 2


def test_second_concurrent_writer_fails_to_commit(spark, store):
    first, second = (store.table("t").stage(make_df(spark, "n int", n)) for n in (1, 2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert_rows(store.table("t").read(), [(1,)])


def test_minor_and_major_compaction_preserve_upserts_and_deletes(spark, store):
    schema, expected, folders = "n int, key string", {}, []
    table = KeyedTable(store.table("t"), schema, ["key"], max_folders=2)
    assert_rows(table.read(), [])
    for batch, (upsert_keys, delete_keys) in enumerate(
        [("abcdef", ""), ("a", "ab"), ("g", ""), ("chij", "d")]
    ):
        updates = make_df(spark, schema, *((batch, key) for key in upsert_keys))
        table.upsert(
            updates,
            delete=table.read(make_df(spark, "key string", *delete_keys)),
            batch=batch,
        )
        expected = {key: n for key, n in expected.items() if key not in delete_keys}
        expected |= dict.fromkeys(upsert_keys, batch)
        assert_rows(table.read(), [(n, key) for key, n in expected.items()])
        folders.append(table.table.folders())
    assert list(map(len, folders)) == [1, 2, 2, 1] and folders[2][0] == folders[0][0]
    assert table.marks() == {"batch": 3}


def test_csv_round_trips_special_characters_with_spark_and_python_readers(spark, store):
    rng = random.Random(0)
    chars = ['"', ",", "\n", "\r", "\\", " ", "\t", "a", "😀", "#", "\0", "\ufeff"]
    rows = [
        (i, *("".join(rng.choices(chars, k=rng.randint(0, 5))) for _ in "ab"))
        for i in range(5000)
    ]
    table = store.table("t", INDEXED_CSV)
    assert_rows(
        table.replace(make_df(spark, "n int, a string, `b,c` string", *rows)).fillna(
            ""
        ),
        rows,
    )

    parsed_rows = []
    for path in Path(*table.folders()).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["", "a", "b,c"]
        parsed_rows += [(int(index), *values) for index, *values in records]
    assert sorted(parsed_rows) == rows


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_loads_curated_table_into_serving_database(spark, sample_dir):
    with settings(spark, {exports.SERVING_URL_SETTING: JDBC_URL}):
        serving_df = exports.serving_database_load(spark, sample_dir)
    assert_rows(
        serving_df, [cell[1:] for cell in brute_force.curate_athletes(sample_dir)]
    )
