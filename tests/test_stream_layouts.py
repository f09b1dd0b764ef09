"""Stream jobs give the same result whether a table is one file or a folder of part files."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.evaluation import class_report_rows
from tessera.plans.mail import label_frames
from tessera.plans.weblog import status_counts_stream
from tessera.streaming.status_counts import run_status_counts


@pytest.mark.parametrize("job, table, order", [
    (status_counts_stream, "access_log_lines", "arrived_at"),
])
def test_folder_tables_equal_files(spark, data_dir, tmp_path, job, table, order):
    source = spark.read.parquet(f"{data_dir}/{table}.parquet")
    source.repartitionByRange(3, F.col(order).desc()).write.parquet(str(tmp_path / f"{table}.parquet"))

    def rows(base):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(spark, base).collect()), key=repr)
    got = rows(str(tmp_path))
    assert got and got == rows(data_dir)


def test_small_log_files_share_a_batch(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/access_log_lines.parquet").repartition(5).write.parquet(f"{tmp_path}/in/access_log_lines.parquet")
    for name, limit, batches in (("all", None, 1), ("each", 1, 5)):
        run_status_counts(spark, f"{tmp_path}/in", "access_log_lines.parquet", f"{tmp_path}/{name}/checkpoint", f"{tmp_path}/{name}/out", limit)
        assert len(list((tmp_path / name / "out").glob("batch=*"))) == batches


def test_f1_is_null_without_any_hit(spark):
    frame = spark.createDataFrame([(0, 1), (1, 0)], "label int, prediction int")
    assert [r["f1"] for r in class_report_rows(frame, "label", "prediction", [0, 1])] == [None, None]


def test_labels_lose_all_white_space_around_them(spark):
    messages = spark.createDataFrame([("a", "x")], "path string, raw string")
    index = spark.createDataFrame([("\tSpam \n", "a")], "label string, path string")
    assert [r.label for r in label_frames(messages, index)[0].collect()] == ["spam"]
