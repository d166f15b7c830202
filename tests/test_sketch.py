"""The sketch-based jobs pick values whose rank is within the stated tolerance."""

import os

from pyspark.sql import functions as F

from loanlens.operators.cleaning import CAPPED_COLUMNS
from loanlens.plans import applicants
from loanlens.sources.tables import read_table


def _rank_ok(df, col, value, p):
    c = F.col(col)
    r = df.agg(F.count(c).alias("n"), F.count_if(c < value).alias("below"), F.count_if(c <= value).alias("upto")).first()
    target, slack = p * r.n, 0.001 * r.n + 1
    # the value occupies ranks below+1 .. upto (1-based); one of them must be close enough
    return r.upto >= target - slack and r.below + 1 <= target + slack


def test_sketch_caps_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    raw = read_table(spark, tables_dir, "applicants")
    capped = applicants.cap_percentile_sketch(spark, tables_dir)
    for col in CAPPED_COLUMNS:
        cap = capped.agg(F.max(col)).first()[0]
        assert _rank_ok(raw, col, cap, 0.99), col
        assert raw.where(F.col(col) == cap).count() > 0


def test_sketch_medians_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    raw = read_table(spark, tables_dir, "applicants")
    filled = applicants.impute_median_sketch(spark, tables_dir)
    for col in ["AMT_ANNUITY", "EXT_SOURCE_3", "OWN_CAR_AGE", "DAYS_EMPLOYED"]:
        gaps = raw.where(F.col(col).isNull()).select("SK_ID_CURR")
        fills = filled.join(gaps, "SK_ID_CURR").select(col).distinct().collect()
        assert len(fills) == 1
        assert _rank_ok(raw.select(F.col(col).cast("double").alias(col)), col, fills[0][0], 0.5), col
