"""Malware detection over ``binaries``: feature tables of executable files and one detector per format.

Exact copies of a file share a side of the split, which is decided by a hash of the content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import TWO_32
from tessera.operators import detect
from tessera.operators.evaluation import class_report_rows
from tessera.plans.intrusion import model_dir
from tessera.session import scratch_path
from tessera.sources.tables import read_table, spread

REPORT = ["accuracy", "precision", "recall", "f1", "fpr"]


def labelled_files(spark: SparkSession, base_dir: str, share: float = 0.7) -> DataFrame:
    """Every file with its label and its side of the split."""
    files = read_table(spark, base_dir, "binaries").select("path", "content", "label")
    digest = F.conv(F.substring(F.md5("content"), 1, 8), 16, 10).cast("bigint")
    return spread(files).withColumn("is_train", digest < F.lit(share * TWO_32))


def pe_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect.pe_feature_table(labelled_files(spark, base_dir))


def elf_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect.elf_feature_table(labelled_files(spark, base_dir))


def binary_string_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect.binary_string_features(labelled_files(spark, base_dir))


def fit_detector(train: DataFrame, trees: int = 100, least_importance: float = 0.01, seed: int = 42):
    """A forest on the features that matter to a first forest, or None where there is nothing to tell apart."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorSlicer
    if train.select("y").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=trees, seed=seed)
    importances = forest.fit(train).featureImportances.toArray()
    kept = [i for i, v in enumerate(importances.tolist()) if v > least_importance]
    if not kept:
        return None
    return Pipeline(stages=[VectorSlicer(inputCol="features", outputCol="kept", indices=kept), forest.copy().setFeaturesCol("kept")]).fit(train)


def malware_detector(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test quality of one detector per format, on header fields and string counts.

    Only valid files take part.  ``out_dir`` receives, per format, the fitted model and the
    prediction of every test file.  A format whose training files are all of one class has no
    model; its files are predicted to be of that class, or to be benign where there are none.
    """
    from pyspark.ml.functions import array_to_vector
    out_dir = out_dir or model_dir(spark, base_dir, "malware_detector")
    files = labelled_files(spark, base_dir)
    scratch = scratch_path(spark, "malware_features")
    tables = {"pe": (detect.pe_feature_table(files), detect.PE_FEATURES), "elf": (detect.elf_feature_table(files), detect.ELF_FEATURES)}
    for name, (table, features) in tables.items():
        table.where("valid").select("path", F.array(*[F.col(f).cast("double") for f in features]).alias("header")).write.parquet(f"{scratch}/format={name}")
    headers = spark.read.parquet(scratch)
    strings = detect.binary_string_features(files.join(headers.select("path"), "path", "left_semi"))
    rows = headers.join(strings, "path").select(
        "path", "format", "is_train", (F.col("label") == "malware").cast("double").alias("y"),
        array_to_vector(F.concat("header", F.map_values("token_counts").cast("array<double>"))).alias("features")).cache()
    report = []
    for name in tables:
        chosen = rows.where(F.col("format") == name)
        train, test = chosen.where("is_train"), chosen.where(~F.col("is_train"))
        model = fit_detector(train)
        if model:
            model.write().overwrite().save(f"{out_dir}/{name}/model")
            predicted = model.transform(test)
        else:
            predicted = test.withColumn("prediction", F.lit(train.agg(F.max("y")).first()[0] or 0.0))
        predicted.select("path", "y", "prediction").write.mode("overwrite").parquet(f"{out_dir}/{name}/predictions")
        quality = class_report_rows(spark.read.parquet(f"{out_dir}/{name}/predictions"), "y", "prediction", [0.0, 1.0])
        report.append((name, quality[0]["support"] + quality[1]["support"], *[quality[1][m] for m in REPORT]))
    rows.unpersist()
    return spark.createDataFrame(report, "format string, files bigint, " + ", ".join(f"{m} double" for m in REPORT))
