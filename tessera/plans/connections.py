"""Network-connection records for intrusion detection (``connections``).

Column-wise statistics over the 38 numeric features are computed in single wide
aggregations (one pass over the table) or over the unpivoted long form grouped by
(column, family); attack families come from a fixed name-to-family table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_u32, row_key, TWO_32
from tessera.operators import relational as REL
from tessera.sources.tables import read_table, write_table, written_table

COUNT_FEATURES = [
    "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot", "num_failed_logins",
    "logged_in", "num_compromised", "root_shell", "su_attempted", "num_root", "num_file_creations",
    "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "dst_host_count", "dst_host_srv_count"]
RATE_FEATURES = [
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate",
    "srv_diff_host_rate", "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate"]
CATEGORICAL = ["protocol_type", "service", "flag"]
COLUMNS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
    "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login",
    "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate", "attack_type", "difficulty"]
NUMERIC = [c for c in COLUMNS if c in COUNT_FEATURES or c in RATE_FEATURES]
FEATURES = [c for c in COLUMNS if c not in ("attack_type", "difficulty")]
SCHEMA = ", ".join(
    f"{c} {'string' if c in CATEGORICAL or c == 'attack_type' else 'int' if c == 'difficulty' else 'double' if c in RATE_FEATURES else 'bigint'}"
    for c in COLUMNS)

# Attack name -> family, as used by the intrusion jobs; any other name has no family.
FAMILIES = {
    "dos": ["apache2", "back", "land", "neptune", "mailbomb", "pod", "processtable", "smurf", "teardrop",
            "udpstorm", "worm"],
    "probe": ["ipsweep", "mscan", "nmap", "portsweep", "saint", "satan"],
    "u2r": ["buffer_overflow", "loadmodule", "perl", "ps", "rootkit", "sqlattack", "xterm"],
    "r2l": ["ftp_write", "guess_passwd", "http_tunnel", "imap", "multihop", "named", "phf", "sendmail",
            "snmpgetattack", "snmpguess", "spy", "warezclient", "warezmaster", "xclock", "xsnoop"],
    "normal": ["normal"],
}
FAMILY_ORDER = ["normal", "dos", "probe", "r2l", "u2r"]


def recode(col, mapping: dict[str, list[str]], default=None):
    """Map values to groups by a small literal table; unmapped values get ``default``."""
    pairs = [x for fam, names in mapping.items() for n in names for x in (F.lit(n), F.lit(fam))]
    m = F.create_map(*pairs)
    out = F.try_element_at(m, col)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def family_of(col="attack_type"):
    return recode(F.col(col), FAMILIES)


def raw_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "connections", schema=SCHEMA)


def validate_connections(df: DataFrame):
    """``(valid, rejects)`` under the declared schema's field rules."""
    reason = F.when(F.lit(False), F.lit(None))
    for c in COLUMNS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing {c}"))
    for c in COUNT_FEATURES:
        reason = reason.when(F.col(c) < 0, F.lit(f"negative {c}"))
    for c in RATE_FEATURES:
        reason = reason.when(~F.col(c).between(0.0, 1.0), F.lit(f"{c} outside [0, 1]"))
    reason = (reason.when(~F.col("protocol_type").isin("tcp", "udp", "icmp"), F.lit("bad protocol_type"))
              .when(F.trim(F.col("attack_type")) == "", F.lit("empty attack_type")))
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def load_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_connections(raw_connections(spark, base_dir))[0]


def write_connections(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    valid, rejects = validate_connections(raw_connections(spark, base_dir))
    write_table(valid, f"{out_dir}/connections")
    write_table(rejects, f"{out_dir}/connection_rejects")
    return {"kept": spark.read.parquet(f"{out_dir}/connections").count(),
            "rejected": spark.read.parquet(f"{out_dir}/connection_rejects").count()}


def save_connections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid connection records and the invalid ones; returns the first table as written."""
    return written_table(write_connections, spark, base_dir, "connections", out_dir)


def attack_family_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = raw_connections(spark, base_dir)
    return (c.groupBy("attack_type").agg(F.count(F.lit(1)).alias("n"))
            .select("attack_type", family_of().alias("family"), "n"))


def connection_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return REL.profile_columns(raw_connections(spark, base_dir))


def connection_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return REL.sparse_columns(raw_connections(spark, base_dir), NUMERIC, 0.5)


def connection_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    from tessera.plans.weather import describe
    c = raw_connections(spark, base_dir).withColumn("family", F.coalesce(family_of(), F.lit("unmapped")))
    long = REL.unpivot_columns(c, ["family"], NUMERIC)
    return describe(long, "value", ["column_name", "family"])


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return REL.correlation_pairs(raw_connections(spark, base_dir), NUMERIC)


def is_attack():
    return F.when(F.col("attack_type") == "normal", 0).otherwise(1)


def label_correlation_selection(spark: SparkSession, base_dir: str, threshold: float = 0.1) -> DataFrame:
    c = raw_connections(spark, base_dir).withColumn("__y", is_attack().cast("double"))
    r = c.agg(*[REL.pearson(F.col(f).cast("double"), F.col("__y")).alias(f) for f in NUMERIC]).first()
    rows = [(f, r[f], r[f] is not None and abs(r[f]) > threshold) for f in NUMERIC]
    return spark.createDataFrame(rows, "feature string, r double, kept boolean")


def binned_features(df: DataFrame, numeric: list[str], categorical: list[str], bins: int = 10) -> DataFrame:
    """Replace numeric columns by equal-width bin numbers (strings) between min and max."""
    r = df.agg(*[F.min(c).alias(f"lo_{c}") for c in numeric], *[F.max(c).alias(f"hi_{c}") for c in numeric]).first()
    out = []
    for c in numeric:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        if lo is None or hi == lo:
            out.append(F.lit("0").alias(c))
        else:
            w = (float(hi) - float(lo)) / bins
            b = F.least(F.floor((F.col(c).cast("double") - F.lit(float(lo))) / F.lit(w)), F.lit(bins - 1))
            out.append(b.cast("string").alias(c))
    return df.select(*out, *[F.col(c).cast("string") for c in categorical], *[c for c in df.columns
                                                                                if c not in numeric and c not in categorical])


def mutual_information(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """``(feature, mi)`` in nats from contingency counts of (feature value, label)."""
    long = df.select(label, *features).unpivot([label], features, "feature", "x")
    cells = long.groupBy("feature", "x", label).agg(F.count(F.lit(1)).alias("nxy"))
    from pyspark.sql import Window
    wf = Window.partitionBy("feature")
    cells = (cells.withColumn("n", F.sum("nxy").over(wf))
             .withColumn("nx", F.sum("nxy").over(Window.partitionBy("feature", "x")))
             .withColumn("ny", F.sum("nxy").over(Window.partitionBy("feature", label))))
    term = F.col("nxy") / F.col("n") * F.log(F.col("nxy").cast("double") * F.col("n") / F.col("nx") / F.col("ny"))
    return cells.groupBy("feature").agg(F.sum(term).alias("mi"))


def mutual_info_selection(spark: SparkSession, base_dir: str, threshold: float = 0.1) -> DataFrame:
    c = raw_connections(spark, base_dir).withColumn("family", family_of()).where(F.col("family").isNotNull())
    binned = binned_features(c.select(*FEATURES, "family"), NUMERIC, CATEGORICAL)
    mi = mutual_information(binned, FEATURES, "family")
    return mi.select("feature", "mi", (F.col("mi") > threshold).alias("kept"))


def category_attack_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    c = raw_connections(spark, base_dir).withColumn("__y", is_attack())
    long = c.select("__y", *CATEGORICAL).unpivot(["__y"], CATEGORICAL, "column_name", "level")
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.avg(F.col("__y").cast("double")).alias("attack_rate"))


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Code table ``(column_name, value, code)``: values sorted ascending, numbered from 0."""
    from pyspark.sql import Window
    long = df.select(*cols).unpivot([], cols, "column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.where(F.col("value").isNotNull()).withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_connection_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_codes(raw_connections(spark, base_dir), CATEGORICAL + ["attack_type"])


def scaler_parameters(df: DataFrame, cols: list[str]) -> DataFrame:
    r = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"),
                                            F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    rows = [(c, r[f"m_{c}"], r[f"s_{c}"], float(r[f"lo_{c}"]), float(r[f"hi_{c}"])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "feature string, mean double, stddev double, min double, max double")


def fit_feature_scalers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaler_parameters(raw_connections(spark, base_dir), NUMERIC)


def remove_outliers(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Keep rows with ``|x - mean| / sd <= z`` for every column (sd 0 keeps all)."""
    r = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    cond = F.lit(True)
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        if s:
            cond = cond & (F.abs((F.col(c) - F.lit(m)) / F.lit(s)) <= z)
    return df.where(cond)


def byte_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_outliers(raw_connections(spark, base_dir), ["src_bytes", "dst_bytes"])


def log_scale_counts(spark: SparkSession, base_dir: str, eps: float = 1e-6) -> DataFrame:
    c = raw_connections(spark, base_dir)
    return c.select("attack_type", *[F.log(F.col(x) + F.lit(eps)).alias(f"log_{x}")
                                     for x in ["src_bytes", "dst_bytes", "count", "srv_count"]])


def content_hash(cols=COLUMNS):
    return md5_u32(row_key(cols))


def families(df: DataFrame) -> DataFrame:
    return df.withColumn("family", family_of()).where(F.col("family").isNotNull())


def oversample(df: DataFrame, label: str, targets: dict[str, int], seed: int = 42) -> DataFrame:
    """Each listed class drawn with replacement up to an exact size; other classes unchanged.

    Rows get a distributed index inside their class; draw j of class c picks row
    ``hash(seed, c, j) mod size(c)``, so the sample is repeatable for the same input.
    """
    spark = df.sparkSession
    listed = list(targets)
    keep = df.where(~F.col(label).isin(listed))
    pool = df.where(F.col(label).isin(listed)).withColumn("__h", md5_u32(row_key(df.columns), seed))
    indexed = REL.group_row_index(pool, label, [F.col("__h")] + [F.col(c) for c in df.columns], "__i")
    draws = None
    for cls, n in targets.items():
        d = spark.range(n).select(F.lit(cls).alias(label), F.col("id").alias("__j"))
        draws = d if draws is None else draws.unionByName(d)
    sizes = indexed.groupBy(label).agg(F.first("__gsize").alias("__size"))
    picks = (draws.join(F.broadcast(sizes), label)
             .withColumn("__i", md5_u32(F.concat_ws(":", F.col(label), F.col("__j")), seed) % F.col("__size"))
             .select(label, "__i"))
    drawn = picks.join(indexed, [label, "__i"]).select(*df.columns)
    return keep.unionByName(drawn)


def oversample_minorities(spark: SparkSession, base_dir: str, size: int = 10_000) -> DataFrame:
    c = families(raw_connections(spark, base_dir))
    return oversample(c, "family", {"u2r": size, "r2l": size})


def stratified_split(df: DataFrame, label: str, share: float = 0.7, seed: int = 42,
                     cols=COLUMNS) -> DataFrame:
    """Add ``side``: per class, rows ordered by content hash; the first round(share n) train."""
    h = df.withColumn("__h", md5_u32(row_key(cols), seed))
    idx = REL.group_row_index(h, label, [F.col("__h")] + [F.col(c) for c in cols], "__i")
    cut = F.floor(F.col("__gsize") * F.lit(share) + F.lit(0.5))
    return idx.withColumn("side", F.when(F.col("__i") < cut, "train").otherwise("test")).drop("__h", "__i", "__gsize")


def write_stratified_split(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(stratified_split(families(raw_connections(spark, base_dir)), "family"), f"{out_dir}/connections_split")


def stratified_split_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record with its ``side``; returns the number of rows per family and side."""
    split = written_table(write_stratified_split, spark, base_dir, "connections_split", out_dir)
    return split.groupBy("family", "side").agg(F.count(F.lit(1)).alias("rows"))


_FAMILY_CASE = "CASE " + " ".join(
    f"WHEN attack_type IN ({', '.join(repr(n) for n in names)}) THEN '{fam}'" for fam, names in FAMILIES.items()) + " END"

ATTACK_FAMILY_COUNTS_SQL = f"""
SELECT attack_type, {_FAMILY_CASE} AS family, count(*) AS n FROM connections GROUP BY attack_type
"""

CATEGORY_ATTACK_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows, avg(CASE WHEN attack_type = 'normal' THEN 0 ELSE 1 END) AS attack_rate FROM connections GROUP BY {c}"
    for c in CATEGORICAL)

ENCODE_CONNECTION_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT {c} AS v FROM connections WHERE {c} IS NOT NULL)"
    for c in CATEGORICAL + ["attack_type"])

FIT_FEATURE_SCALERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM connections"
    for c in NUMERIC)

LOG_SCALE_COUNTS_SQL = """
SELECT attack_type, ln(src_bytes + 1e-6) AS log_src_bytes, ln(dst_bytes + 1e-6) AS log_dst_bytes,
       ln(count + 1e-6) AS log_count, ln(srv_count + 1e-6) AS log_srv_count FROM connections
"""

BYTE_OUTLIER_FILTER_SQL = """
WITH s AS (SELECT avg(src_bytes) AS ms, stddev_pop(src_bytes) AS ss, avg(dst_bytes) AS md, stddev_pop(dst_bytes) AS sd FROM connections)
SELECT c.* FROM connections c, s
WHERE (s.ss = 0 OR abs((c.src_bytes - s.ms) / s.ss) <= 3) AND (s.sd = 0 OR abs((c.dst_bytes - s.md) / s.sd) <= 3)
"""

CONNECTION_SPARSE_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = 0) / count(*) AS share FROM connections"
    for c in NUMERIC) + ") WHERE share > 0.5"

CONNECTION_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, coalesce({_FAMILY_CASE}, 'unmapped') AS family, count({c}) AS n, avg({c}::DOUBLE) AS mean,
        CASE WHEN count({c}) > 1 THEN stddev_samp({c}::DOUBLE) END AS stddev, min({c})::DOUBLE AS min,
        quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
        quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max FROM connections GROUP BY 2"""
    for c in NUMERIC)

LOAD_CONNECTIONS_SQL = ("SELECT * FROM connections WHERE "
                        + " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)
                        + " AND " + " AND ".join(f"{c} >= 0" for c in COUNT_FEATURES)
                        + " AND " + " AND ".join(f"{c} BETWEEN 0 AND 1" for c in RATE_FEATURES)
                        + " AND protocol_type IN ('tcp', 'udp', 'icmp') AND trim(attack_type) <> ''")

LABEL_CORRELATION_SELECTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_pop({c}) > 0 THEN corr({c}, CASE WHEN attack_type = 'normal' THEN 0 ELSE 1 END) END AS r, "
    f"coalesce(abs(CASE WHEN stddev_pop({c}) > 0 THEN corr({c}, CASE WHEN attack_type = 'normal' THEN 0 ELSE 1 END) END) > 0.1, false) AS kept "
    f"FROM connections" for c in NUMERIC)
