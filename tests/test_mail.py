import email
from collections import Counter

import regex

from tessera.plans import mail as M


def _python_tokens(raw, stops):
    msg = email.message_from_string(raw)
    subject = msg.get("Subject") or ""
    if msg.is_multipart():
        body = "\n".join(p.get_payload() for p in msg.walk()
                         if not p.is_multipart() and p.get_content_type() == "text/plain")
    else:
        body = msg.get_payload()
    text = (subject + "\n" + body).lower()
    text = regex.sub(r"(?<!\S)[^\s@]+@[^\s@]*\.[^\s@]*(?!\S)", "emailaddress", text)
    text = regex.sub(r"[^\p{L}\p{N}]", " ", text)
    return Counter(t for t in text.split() if len(t) >= 3 and t not in stops)


def test_tokens_match_stdlib_parser(spark, data_dir):
    corpus = M.load_mail_corpus(spark, data_dir).toPandas()
    want = set()
    for path, raw in zip(corpus.path, corpus.raw):
        for tok, n in _python_tokens(raw.replace("\r\n", "\n"), set(M.MAIL_STOP_WORDS)).items():
            want.add((path, tok, n))
    got = {(r.path, r.token, r.n) for r in M.mail_tokens(spark, data_dir).collect()}
    assert got == want


def test_labels_and_side_tables(spark, data_dir, tmp_path):
    counts = M.write_mail_corpus(spark, data_dir, str(tmp_path))
    total = spark.read.parquet(f"{data_dir}/mail_messages.parquet").count()
    assert counts["labelled"] + counts["unlabelled"] == total


def test_spam_models(spark, data_dir):
    terms = M.spam_exclusive_terms(spark, data_dir).toPandas()
    assert len(terms) <= 40 and list(terms["rank"]) == list(range(1, len(terms) + 1))
    nb = M.spam_naive_bayes(spark, data_dir).toPandas()
    bl = M.spam_blacklist_predictions(spark, data_dir).toPandas()
    assert set(nb.path) == set(bl.path)
    assert ((nb.log_odds > 0).astype(int) == nb.prediction).all()
    cm = M.spam_confusion_matrix(spark, data_dir).toPandas()
    assert len(cm) == 4 and cm.n.sum() == len(nb) and abs(cm.share.sum() - 1) < 1e-9
    rep = M.spam_classifier_report(spark, data_dir).toPandas()
    assert len(rep) == 8
    nb_acc = rep[rep.model == "naive_bayes"].accuracy.iloc[0]
    assert abs(nb_acc - (nb.label == nb.prediction).mean()) < 1e-12


def test_naive_bayes_matches_brute_force(spark, data_dir):
    import math
    import pandas as pd
    msgs, toks = M._split(spark, data_dir)
    msgs, toks = msgs.toPandas(), toks.toPandas()
    train = toks[toks.is_train]
    vocab = set(train.token)
    c = {k: Counter() for k in (0, 1)}
    for t, n, y in zip(train.token, train.n, train.is_spam):
        c[y][t] += n
    totals = {k: sum(c[k].values()) for k in (0, 1)}
    tm = msgs[msgs.is_train]
    prior = {k: (tm.is_spam == k).mean() for k in (0, 1)}
    want = {}
    for path in msgs[~msgs.is_train].path:
        mt = toks[toks.path == path]
        s = {k: math.log(prior[k]) + sum(n * math.log((c[k][t] + 1) / (totals[k] + len(vocab)))
                                         for t, n in zip(mt.token, mt.n) if t in vocab) for k in (0, 1)}
        want[path] = s[1] - s[0]
    got = M.spam_naive_bayes(spark, data_dir).toPandas()
    assert len(got) == len(want)
    for path, lo in zip(got.path, got.log_odds):
        assert abs(lo - want[path]) < 1e-6 * max(1.0, abs(lo))
