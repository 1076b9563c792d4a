"""The corpus pipeline and its stages on small made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.llm import exact_copies, mixing, near_copies, packing, quality, sharding

WORDS = "river stone cloud maple harbor lantern copper meadow signal winter garden bridge silver timber orchard".split()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def rows():
    base = prose(1, 200)
    texts = [None, "", base, base, base + " end", prose(2, 30_000), "One"] + [prose(i, 60) for i in range(10, 60)]
    found = [(i, t, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return found + [found[8], (None, prose(70, 50), "en", "s1", 0), (None, prose(71, 50), None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, and labels that call every document with the word junk poor."""
    root = str(tmp_path_factory.mktemp("corpus"))
    poor = [(1000 + i, "junk click now " * 20 + prose(i, 5), "en", "s1", 9) for i in range(40)]
    docs = spark.createDataFrame(rows() + poor, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(10, 50)] + [(1000 + i, 0, 0) for i in range(20)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_extra_columns_may_have_any_name(spark, folder):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, source string, n_chars long")
    names = ["keep", "of", "range", "start", "to_shard", "key_range", "size", "kept", "component_id", "text_sha256", "node", "id", "piece"]
    docs = docs.select("*", *[F.lit(1).alias(n) for n in names])
    for stage in (quality.drop_poor_documents, exact_copies.drop_exact_copies, near_copies.drop_near_copies, mixing.take_mix):
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs, folder).count() > 40
    assert sharding.shard_by_bytes(docs, 3).count() == packing.pack_corpus(spark, docs, folder).select("doc_id", "start").where(
        "start = 0").count() == len(rows())
