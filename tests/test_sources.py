"""Readers, schema checks, ingestion quarantine and the score sink on small made-up files."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_dirs import odd_dir
from riskloom.sources import ingest
from riskloom.sources.schemas import OPERATIONS, SCHEMAS
from riskloom.sources.tables import SchemaMismatch, check_schema, read_csv_table, read_labeled_csv, read_table


def _folder(scratch: str, name: str) -> str:
    path = f"{scratch}/{name}-{uuid.uuid4().hex}".replace("file:", "")
    os.makedirs(path)
    return path


def test_schema_mismatch_is_reported(spark):
    df = spark.createDataFrame([(1, "x")], "uid string, day string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema(df, OPERATIONS, "operations")
    assert "uid is string" in str(err.value) and "missing column mode" in str(err.value)


def test_headerless_labelled_file_keeps_every_row(spark, scratch):
    folder = _folder(scratch, "labelled")
    # Made-up numeric rows; the first line is data, not a header.
    with open(f"{folder}/records.txt", "w") as fh:
        fh.write("1.0,2.0,0\n3.5,,1\n0.0,4.0,1\n")
    df = read_labeled_csv(spark, f"{folder}/records.txt", 2)
    rows = sorted((r["label"], tuple(r["features"])) for r in df.collect())
    assert rows == [(0, (1.0, 2.0)), (1, (0.0, 4.0)), (1, (3.5, None))]


def test_tab_separated_ratings_without_header(spark, scratch):
    folder = _folder(scratch, "tsv")
    # Made-up rating lines: rater, item, rating, time; one line has a broken rating.
    with open(f"{folder}/ratings.tsv", "w") as fh:
        fh.write("1\t10\t5\t100\n2\t11\tx\t101\n3\t12\t3\t102\n")
    schema = "user_id long, item_id long, rating int, ts long"
    from pyspark.sql.types import _parse_datatype_string

    df = read_csv_table(spark, f"{folder}/ratings.tsv", _parse_datatype_string(schema), header=False, sep="\t")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 10, 5, 100), (2, 11, None, 101), (3, 12, 3, 102)]


def test_ingest_splits_rows_without_loss(spark):
    ops = read_table(spark, odd_dir(), "operations")
    result = ingest.validate_operations(ops)
    clean, bad = result.clean.count(), result.quarantine.count()
    assert clean + bad == ops.count()
    assert result.quarantine.where(F.col("reason").isNull()).count() == 0
    assert result.clean.where(F.col("time_stamp").isNull()).count() == 0


def test_broken_lines_are_quarantined_with_their_text(spark, scratch):
    # Deliberately corrupted ratings, made up for this test.
    lines = ["1\t10\t4\t100\tbase", "2\t11\tfive\t100\tbase", "3\t12", "4\t13\t9\t100\ttest", "5\t14\t5\t100\ttest\textra", "6\t15\t1\t100\ttest"]
    path = f"{scratch}/broken-ratings"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    result = ingest.ingest_csv(spark, path, "user_ratings", f"{scratch}/broken-out", header=False, sep="\t")
    assert sorted(r.user_id for r in result.clean.collect()) == [1, 6]
    rejected = {(r.reason, r.broken_line) for r in result.quarantine.collect()}
    assert rejected == {("rating_out_of_range", None), *(("unparsable_line", lines[i]) for i in (1, 2, 4))}
