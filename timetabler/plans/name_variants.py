"""Stop names that are probably one name spelled differently."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.sources.feed import read_feed

# Unicode white space, as a regular expression class.
SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _composed(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else unicodedata.normalize("NFC", n).lower() for n in names.to_pylist()], pa.string())


def plain_form(name: Column) -> Column:
    """A name in composed lower-case characters with single blanks between
    words.  Spark has no Unicode normalisation, so that step runs in Python;
    call this on distinct names."""
    return F.trim(F.regexp_replace(F.arrow_udf(_composed, "string")(name), SPACES, " "))


def one_edit_apart(forms: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in column ``form`` that one inserted, deleted or
    replaced character turns into each other, each pair once.

    Every text is filed under the texts that remain when one character is
    taken out.  Two texts differ by a replacement at place p exactly if both
    leave the same rest there, and by an insertion if one is a rest of the
    other, so equi-joins find all pairs and nothing else is compared.  Rests
    are joined by hash and length and checked as text afterwards."""
    texts = forms.select("form").distinct()

    def rest(text: str, at: str) -> Column:
        return F.concat(F.substring(text, 1, F.col(at) - 1), F.substring(text, F.col(at) + 1, F.length(text)))

    rests = (texts.where("form != ''").withColumn("at", F.explode(F.sequence(F.lit(1), F.length("form"))))
             .withColumn("key", F.xxhash64(rest("form", "at"))))
    left = rests.select(F.col("form").alias("a"), "at", "key")
    replaced = (left.join(rests.select(F.col("form").alias("b"), "at", "key"), ["at", "key"])
                .where((F.col("a") < F.col("b")) & (rest("a", "at") == rest("b", "at"))).select("a", "b"))
    shorter = texts.select(F.col("form").alias("b"), F.xxhash64("form").alias("key"))
    inserted = left.join(shorter, "key").where(rest("a", "at") == F.col("b")).select("a", "b").distinct()
    return replaced.unionByName(inserted)


def name_variants(stops: DataFrame) -> DataFrame:
    """Pairs of different stop names with equal plain forms (edits 0) or plain
    forms one edit apart (edits 1), with the stops that carry each name."""
    names = (stops.groupBy(F.col("stop_name").alias("name")).agg(F.count(F.lit(1)).alias("stops"))
             .where("name is not null").withColumn("form", plain_form(F.col("name"))).checkpoint())
    one = names.select(F.col("name").alias("name_1"), F.col("stops").alias("stops_1"), F.col("form").alias("a"))
    two = names.select(F.col("name").alias("name_2"), F.col("stops").alias("stops_2"), F.col("form").alias("b"))
    same = one.join(two, one["a"] == two["b"]).where("name_1 < name_2").withColumn("edits", F.lit(0))
    near = one_edit_apart(names).join(one, "a").join(two, "b").withColumn("edits", F.lit(1))
    in_order = F.col("name_1") < F.col("name_2")
    return same.unionByName(near.select(*same.columns)).select(
        F.least("name_1", "name_2").alias("name_a"), F.greatest("name_1", "name_2").alias("name_b"), "edits",
        F.when(in_order, F.col("stops_1")).otherwise(F.col("stops_2")).alias("stops_a"),
        F.when(in_order, F.col("stops_2")).otherwise(F.col("stops_1")).alias("stops_b"))


def stop_name_near_duplicates_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    from timetabler.session import shared_dir

    shared_dir(spark)
    return name_variants(read_feed(spark, feed_dir).stops)
