"""Loading named Parquet tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path

#: Size of the files that a running count takes in one batch.
BATCH_BYTES = 512 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; an explicit schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"`` or None where nothing exists, on any file system Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    return "folder" if fs.getFileStatus(target).isDirectory() else "file"


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: str, files_per_batch: int | None = None, batch_bytes: int | None = None) -> DataFrame:
    """A stream over the files of ``<source_dir>/<name>``: a folder of part files, or files matching that name.

    A batch takes ``files_per_batch`` files, or files of up to ``batch_bytes``, the oldest first; all files where neither
    is given.  Every batch runs one task per partition of the state, so many small batches cost more than their rows.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if path_kind(spark, f"{source_dir.rstrip('/')}/{name}") == "folder":
        return reader.parquet(f"{source_dir.rstrip('/')}/{name}")
    return reader.option("pathGlobFilter", name).parquet(source_dir)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sep: str = ",",
                mode: str = "overwrite", header: bool = True) -> None:
    """Save a result as Parquet, CSV/TSV (``sep``) or text lines (a single string column)."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt in ("csv", "tsv"):
        writer.option("header", header).option("sep", "\t" if fmt == "tsv" else sep).csv(path)
    elif fmt == "text":
        writer.text(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def written_table(write, spark: SparkSession, base_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Run a job ``write(spark, base_dir, out_dir)`` and return the table ``name`` that it wrote.

    Without ``out_dir`` the job writes to a fresh folder below the session's shared one.
    """
    out_dir = out_dir or scratch_path(spark, name)
    write(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/{name}")


def spread(df: DataFrame, min_partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster only when it arrives in fewer splits than cores.

    Large inputs are already split by file and row group, so they pass unchanged; a
    small file holding heavy rows (long texts, raw messages) is spread so CPU-bound work
    does not run in a single task.  With ``key`` the rows are hash-partitioned on it, so
    later grouping and windows on that key need no further shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, key) if key else df.repartition(want)
    return df


def bounded_tasks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """``df`` in so many partitions that one holds about ``rows_per_task`` rows at most; unchanged where it already is.

    Well compressed files put millions of rows into one split, too many for a task that keeps
    wide feature rows.
    """
    want = -(-df.count() // rows_per_task)
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = False, schema=None,
                   encoding: str = "UTF-8", names: list[str] | None = None) -> DataFrame:
    """Comma, tab, pipe or space separated files; declared schema, or names for headerless files."""
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_json_documents(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Nested JSON lines with an explicit schema (or inferred when none is given)."""
    return (spark.read.schema(schema) if schema is not None else spark.read).json(path)


def read_labelled_files(spark: SparkSession, root: str, index: DataFrame | None = None, glob: str = "*") -> DataFrame:
    """One row per file ``(path, content, label)``: labelled by an index of ``(label, path)``
    rows when given, else by the file's parent folder name."""
    from pyspark.sql import functions as F
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(root).select("path", "content"))
    if index is not None:
        return files.join(index.select("path", F.lower(F.trim("label")).alias("label")), "path", "left")
    return files.withColumn("label", F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1))
