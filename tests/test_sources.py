import math
import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from cohortloom.sources import label_maps, scratch
from cohortloom.sources.csv_files import read_csv, write_csv
from cohortloom.sources.files import list_files, get_latest_file
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import Outputs, read_first_existing, read_table
from tests.support import assert_same_rows


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded\t",
        '"',
        '""',
        'a"b',
        '"a',
        "\\",
        '\\"',
        "a\\",
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\r",
        "#x",
        "ψυλ 😀",
        "null",
        "NaN",
        "\\N",
        "a\0b",
        "\xa0",
        "x" * 100_000,
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2]
    rows = [(text, i, numbers[i % len(numbers)], text) for i, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, rows, "first string, no bigint, number double, last string"
    ).coalesce(2)
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), df.schema).toArrow(), df.toArrow()
    )


def test_external_csv_without_schema_is_read_as_strings(spark, tmp_path):
    (tmp_path / "visits.csv").write_bytes(b"code,flag\r\n007,1.0\r\n")
    assert read_csv(spark, str(tmp_path), line_end=None).collect() == [("007", "1.0")]


def test_job_outputs_overwrite_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("numbers", spark.range(5))
    assert outputs.write("numbers", spark.range(2)).count() == 2
    assert (tmp_path / "notes.txt").exists()
    assert (
        read_first_existing(
            spark, [outputs.path("absent"), outputs.path("numbers")]
        ).count()
        == 2
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        read_table(spark, str(tmp_path), "absent")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_dir(configured_session) == "hdfs:///shared"


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(scratch.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        scratch.collect_at_most(spark.range(4), 3, "rows")


def test_get_latest_file_selects_by_extension_and_mtime(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, mtime in {
        "old.sav": 1,
        "z.sav": 5,
        "deep/a.sav": 5,
        "new.SAV": 9,
        "new.sav.bak": 9,
    }.items():
        (tmp_path / name).write_text("x")
        os.utime(tmp_path / name, (mtime, mtime))
    files = list_files(spark, str(tmp_path))
    assert get_latest_file(files, ".sav").file_path.endswith("deep/a.sav")
    with pytest.raises(FileNotFoundError):
        get_latest_file(files, ".dta")


def test_class_names_are_null_unless_label_map_is_single_valid_json_object(spark):
    # Synthetic label maps, most of them deliberately malformed.
    expected = {
        '{"1": "b", "0": "\\u00e9", "7": "x"}': ["é", "b"],
        ' {"0": "a", "01": "b"}\n': ["a", None],
        '{"0": "a", "1": null}': ["a", None],
        '{"0": "a", "1": "b': [None, None],
        '{"0": "a", "1": "b"': [None, None],
        '{"0": "a"} trailing': [None, None],
        '{"0": "a"}, {"1": "b"}': [None, None],
        "{'0': 'a'}": [None, None],
        '[{"0": "a"}]': [None, None],
        "": [None, None],
        None: [None, None],
    }
    label_maps_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    actual = label_maps_df.select(
        "text", label_maps.class_names(col("text"), lit(2))
    ).collect()
    assert dict(actual) == expected


def test_label_map_round_trip(spark, tmp_path):
    label_maps.write_label_map(spark, ["Dépression", 'a "b"'], str(tmp_path / "labels"))
    assert label_maps.read_label_map(spark, str(tmp_path / "labels")) == {
        0: "Dépression",
        1: 'a "b"',
    }
