"""Refreshing stored history features batch by batch gives the same table as
attaching histories over all rows, and re-merging a batch changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from loanlens.plans import histories as H
from loanlens.plans import refresh as RF


def test_refresh_equals_full_attach(spark, data_root, monkeypatch):
    monkeypatch.setattr(RF, "MIN_BUCKETS", 3)
    tables_dir = os.path.join(data_root, "odd")
    frames = {"bureau": H.bureau_frame, "previous": H.previous_frame, "installments": H.installment_frame,
              "pos_cash": H.pos_cash_frame, "card": H.card_frame}
    frames = {s: fn(spark, tables_dir) for s, fn in frames.items()}

    def part(df):
        return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3))

    keys = H.applicant_keys(spark, tables_dir)
    state = tempfile.mkdtemp(prefix="refresh-")
    for i in range(3):
        RF.merge_batch(spark, state, f"b{i}", keys, {s: df.where(part(df) == i) for s, df in frames.items()})
    before = RF.current_version(spark, state)["version"]
    RF.merge_batch(spark, state, "b2", keys, {s: df.where(part(df) == 2) for s, df in frames.items()})
    assert RF.current_version(spark, state)["version"] == before
    got = RF.stored_features(spark, state)
    want = H.attach_histories(spark, tables_dir)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())


def test_refresh_touching_some_buckets_keeps_the_rest(spark, data_root, monkeypatch):
    monkeypatch.setattr(RF, "MIN_BUCKETS", 8)
    tables_dir = os.path.join(data_root, "odd")
    frames = {"bureau": H.bureau_frame, "previous": H.previous_frame, "installments": H.installment_frame,
              "pos_cash": H.pos_cash_frame, "card": H.card_frame}
    frames = {s: fn(spark, tables_dir) for s, fn in frames.items()}
    inst = frames["installments"]
    # later rows: instalments of a few applicants only, so the bureau caps cannot move
    late = F.pmod(F.col("SK_ID_CURR"), F.lit(50)) == 7
    keys = H.applicant_keys(spark, tables_dir)
    state = tempfile.mkdtemp(prefix="refresh-")
    first = dict(frames, installments=inst.where(~late | F.col("SK_ID_CURR").isNull()))
    v0 = RF.merge_batch(spark, state, "initial", keys, first)
    v1 = RF.merge_batch(spark, state, "late-instalments", keys, {"installments": inst.where(late)})
    assert v1["caps"] == v0["caps"]
    unchanged = [b for b, ver in v1["features"].items() if ver == v0["features"].get(b)]
    assert unchanged, "a batch touching a few applicants should leave some buckets as they were"
    got = RF.stored_features(spark, state)
    want = H.attach_histories(spark, tables_dir)
    assert_same_rows(got.collect(), want.collect())


def test_a_merge_stopped_before_its_marker_can_run_again(spark, data_root, monkeypatch):
    tables_dir = os.path.join(data_root, "odd")
    keys, rows = H.applicant_keys(spark, tables_dir), {"bureau": H.bureau_frame(spark, tables_dir)}
    state, commit = tempfile.mkdtemp(prefix="refresh-"), RF._commit

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(RF, "_commit", stop)
    try:
        RF.merge_batch(spark, state, "b0", keys, rows)
    except KeyboardInterrupt:
        pass
    assert RF.current_version(spark, state) is None

    # Another merge of a different batch wins the race for the first version.
    def lose(spark_, state_, version, payload):
        monkeypatch.setattr(RF, "_commit", commit)
        RF.merge_batch(spark, state, "other", keys, {"card": H.card_frame(spark, tables_dir)})
        return commit(spark_, state_, version, payload)

    monkeypatch.setattr(RF, "_commit", lose)
    RF.merge_batch(spark, state, "b0", keys, rows)
    assert sorted(RF.current_version(spark, state)["merged"]) == ["b0", "other"]
    expected = tempfile.mkdtemp(prefix="refresh-")
    RF.merge_batch(spark, expected, "all", keys, rows | {"card": H.card_frame(spark, tables_dir)})
    assert_same_rows([tuple(r) for r in RF.stored_features(spark, state).collect()],
                     [tuple(r) for r in RF.stored_features(spark, expected).collect()])
