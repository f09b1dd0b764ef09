import pytest
from pyspark.sql import functions as F

from tessera.plans import connections as CN
from tests.conftest import assert_same_rows, duck

CASES = [
    (CN.attack_family_counts, CN.ATTACK_FAMILY_COUNTS_SQL),
    (CN.category_attack_rates, CN.CATEGORY_ATTACK_RATES_SQL),
    (CN.encode_connection_categories, CN.ENCODE_CONNECTION_CATEGORIES_SQL),
    (CN.fit_feature_scalers, CN.FIT_FEATURE_SCALERS_SQL),
    (CN.log_scale_counts, CN.LOG_SCALE_COUNTS_SQL),
    (CN.byte_outlier_filter, CN.BYTE_OUTLIER_FILTER_SQL),
    (CN.connection_sparse_columns, CN.CONNECTION_SPARSE_COLUMNS_SQL),
    (CN.connection_describe, CN.CONNECTION_DESCRIBE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_match_sql(spark, data_dir, fn, sql):
    assert_same_rows(fn(spark, data_dir), sql, data_dir)


def test_profile_and_correlations(spark, data_dir):
    prof = CN.connection_profile(spark, data_dir).toPandas()
    assert len(prof) == 43 and list(prof.position) == list(range(1, 44))
    assert prof.set_index("column_name").loc["protocol_type", "categorical"]
    corr = CN.feature_correlations(spark, data_dir).toPandas()
    assert len(corr) == 38 * 37 // 2
    assert corr[(corr.a == "num_outbound_cmds") | (corr.b == "num_outbound_cmds")].r.isna().all()
    one = duck("SELECT corr(src_bytes, dst_bytes) AS r FROM connections", data_dir)["r"][0]
    got = corr[(corr.a == "src_bytes") & (corr.b == "dst_bytes")].r.iloc[0]
    assert abs(one - got) < 1e-9


def test_selection_tables(spark, data_dir):
    lab = CN.label_correlation_selection(spark, data_dir).toPandas()
    assert len(lab) == 38 and lab.kept.any()
    mi = CN.mutual_info_selection(spark, data_dir).toPandas()
    assert len(mi) == 41 and (mi.mi >= -1e-12).all() and mi.kept.any()
    assert mi.set_index("feature").loc["num_outbound_cmds", "mi"] == pytest.approx(0.0, abs=1e-12)


def test_oversample_counts_and_membership(spark, data_dir):
    out = CN.oversample_minorities(spark, data_dir, size=500).cache()
    counts = {r.family: r["count"] for r in out.groupBy("family").count().collect()}
    raw = CN.families(CN.raw_connections(spark, data_dir))
    base = {r.family: r["count"] for r in raw.groupBy("family").count().collect()}
    for fam in ("normal", "dos", "probe"):
        assert counts[fam] == base[fam]
    for fam in ("u2r", "r2l"):
        assert counts.get(fam, 0) == (500 if base.get(fam) else 0)
    assert out.join(raw, list(raw.columns), "left_anti").count() == 0
    again = CN.oversample_minorities(spark, data_dir, size=500)
    assert again.exceptAll(out).count() == 0


def test_stratified_split_shares(spark, data_dir):
    rows = CN.stratified_split_counts(spark, data_dir).toPandas()
    for fam, g in rows.groupby("family"):
        n = g.rows.sum()
        train = g[g.side == "train"].rows.sum()
        assert train == int(n * 0.7 + 0.5)


def test_validation_rejects(spark):
    good = {c: 0 for c in CN.COLUMNS}
    good.update(protocol_type="tcp", service="http", flag="SF", attack_type="normal", difficulty=1)
    for c in CN.RATE_FEATURES:
        good[c] = 0.5
    bad = dict(good, protocol_type="xyz")
    neg = dict(good, src_bytes=-1)
    df = spark.createDataFrame([tuple(r[c] for c in CN.COLUMNS) for r in (good, bad, neg)], CN.SCHEMA)
    valid, rej = CN.validate_connections(df)
    assert valid.count() == 1 and rej.count() == 2
