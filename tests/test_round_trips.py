"""Readers against real rows: write tables in their raw file layouts to a fresh folder, read them
back with the readers and compare with the tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel import sources
from kestrel.functions import to_cents
from kestrel.sources import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ratings_csv_layout(spark, tables_mid, scratch_dir):
    r = read_table(spark, tables_mid, "ratings").where("rating IS NOT NULL")
    rows = r.select(
        "user_id", "item_id", "rating",
        (F.unix_micros(F.col("rated_at").cast("timestamp")) / 1_000_000).cast("bigint").alias("ts"),
    )
    out = os.path.join(scratch_dir, "ratings")
    layout = rows.toDF("userId", "movieId", "rating", "timestamp")
    layout.repartition(3).write.option("header", True).csv(out)
    back = sources.read_ratings_csv(spark, out).select("user_id", "item_id", "rating")
    _same(back, rows.select("user_id", "item_id", "rating"))


def test_ratings_text_layout(spark, tables_mid, scratch_dir):
    r = read_table(spark, tables_mid, "ratings").where("rating IS NOT NULL")
    line = F.concat_ws("\t", "user_id", "item_id", F.col("rating").cast("string"), F.lit("0"))
    out = os.path.join(scratch_dir, "udata")
    r.select(line.alias("value")).write.text(out)
    back = sources.read_ratings_text(spark, out).select("user_id", "item_id", "rating")
    _same(back, r.select("user_id", "item_id", "rating"))


def test_people_purchases_observations_layouts(spark, tables_mid, scratch_dir):
    people = read_table(spark, tables_mid, "people").dropna().where("name NOT LIKE '% %'")
    people.write.csv(os.path.join(scratch_dir, "people"))
    _same(sources.read_people(spark, os.path.join(scratch_dir, "people")), people)

    purchases = read_table(spark, tables_mid, "purchases").where("amount IS NOT NULL")
    purchases.select("customer_id", "product_id", to_cents("amount").cast("string").alias("amount")).write.csv(
        os.path.join(scratch_dir, "purchases")
    )
    expected = purchases.select("customer_id", to_cents("amount").cast("decimal(18,2)").alias("amount"))
    _same(sources.read_purchases(spark, os.path.join(scratch_dir, "purchases")), expected)

    obs = read_table(spark, tables_mid, "observations").where("reading IS NOT NULL")
    obs.select("station_id", "obs_date", "element", "reading").write.option("ignoreTrailingWhiteSpace", False).option(
        "ignoreLeadingWhiteSpace", False
    ).csv(os.path.join(scratch_dir, "obs"))
    back = sources.read_observations(spark, os.path.join(scratch_dir, "obs"))
    _same(back.where("element NOT RLIKE '\\\\s'"), obs.select("station_id", "element", "reading").where(
        "element NOT RLIKE '\\\\s'"))


def test_graph_and_name_layouts(spark, tables_mid, scratch_dir):
    lines = read_table(spark, tables_mid, "graph_lines")
    lines.select(F.col("line").alias("value")).write.text(os.path.join(scratch_dir, "graph"))
    _same(sources.read_adjacency(spark, os.path.join(scratch_dir, "graph")),
          sources.parse_adjacency_lines(lines))
    names = read_table(spark, tables_mid, "name_lines")
    names.select(F.col("line").alias("value")).write.text(os.path.join(scratch_dir, "names"))
    _same(sources.read_vertex_names(spark, os.path.join(scratch_dir, "names")), sources.parse_name_lines(names))
