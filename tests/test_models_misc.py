import re

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import corpus as C
from tests.conftest import sf_dir


def test_containment_covers_every_match(spark):
    base = sf_dir("sf0.001")
    got = C.interval_containment_join(spark, base).toPandas()
    assert ((got.i_start >= got.o_start) & (got.i_end <= got.o_end)).all()
    n = C.regex_matches(spark, base).count()
    assert len(got) == n and not got.duplicated(["doc_id", "i_start"]).any()
