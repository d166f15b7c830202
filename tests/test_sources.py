"""Reading the tables from CSV gives the same typed rows as from Parquet."""

import csv
import os
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from loanlens.plans import histories
from loanlens.sources.tables import read_table


def test_csv_tables_read_like_parquet(spark, data_root):
    source = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="csv-tables-")
    for name in ["applicants", "installment_payments"]:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        # Reverse the column order so binding by position would go wrong.
        (df.select(*reversed(df.columns)).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv")))
    for name in ["applicants", "installment_payments"]:
        a = read_table(spark, folder, name)
        b = read_table(spark, source, name)
        assert a.schema == b.schema
        assert_same_rows(a.collect(), b.collect())
    got = histories.late_payment_by_applicant(spark, folder)
    want = histories.late_payment_by_applicant(spark, source)
    assert_same_rows(got.collect(), want.collect())


def test_csv_unreadable_number_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    # Made-up rows with a non-numeric amount and a missing token.
    rows = [("1", "2", "1", "x", "-10.0", "-5.0", "100.0", "NA"), ("1", "2", "1", "2", "-10.0", "-12.0", "7", "7")]
    cols = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
            "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]
    spark.createDataFrame(rows, cols).write.option("header", True).csv(os.path.join(folder, "installment_payments.csv"))
    df = read_table(spark, folder, "installment_payments").orderBy(F.col("AMT_PAYMENT").asc_nulls_first())
    got = [(r.NUM_INSTALMENT_NUMBER, r.AMT_PAYMENT) for r in df.collect()]
    assert got == [(None, None), (2, 7.0)]


def test_csv_whole_numbers_with_a_decimal_part(spark, tmp_path):
    # Invented rows, written the way pandas writes a whole-number column with gaps.
    (tmp_path / "bureau_credits.csv").write_text("SK_ID_CURR,SK_ID_BUREAU\n100002.0,5\n,6\n100003.5,7\nx,8\n")
    from loanlens.sources.tables import read_csv
    rows = read_csv(spark, f"{tmp_path}/bureau_credits.csv", "bureau_credits", ["SK_ID_CURR", "SK_ID_BUREAU"]).collect()
    assert [tuple(r) for r in rows] == [(100002, 5), (None, 6), (None, 7), (None, 8)]


def test_csv_cells_survive_exactly(spark, tmp_path):
    # Invented cells that need quotes, as Python's csv module writes them.
    texts = ['say "hi", you', "two\nlines", " outer spaces ", "a;b", "", "back\\slash", 'ends with "', "NA"]
    with open(tmp_path / "applicants.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(["ROOF", "OCCUPATION_TYPE", "number", "SK_ID_CURR", "mixed"])
        for i, t in enumerate(texts):
            out.writerow([t, t, ["1.5", "NA", "-2e3", ""][i % 4], i, "x" if i == 5 else "7"])
    df = read_table(spark, str(tmp_path), "applicants", undeclared=True)
    assert dict(df.dtypes)["number"] == "double" and dict(df.dtypes)["mixed"] == dict(df.dtypes)["ROOF"] == "string"
    rows = {r.SK_ID_CURR: r for r in df.collect()}
    for i, t in enumerate(texts):
        expected = None if t in ("", "NA") else t
        assert (rows[i].ROOF, rows[i].OCCUPATION_TYPE, rows[i].number) == (expected, expected, [1.5, None, -2000.0, None][i % 4])
    assert "ROOF" not in read_table(spark, str(tmp_path), "applicants").columns
