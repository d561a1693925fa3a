"""Stages of the corpus pipeline on small documents made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Eight files of documents; one in five is toxic (a made-up insult), one in
    five a copy, one in five a near copy."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = ["you gromblix number {0}", TEXT, TEXT + " end{0}", "plain text {0} about a{0} b{0} c{0}",
             "some other words {0} with d{0} e{0} f{0}"]
    rows = [(i, texts[i % 5].format(i), f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.repartition(8, "doc_id").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int") \
         .write.parquet(f"{path}/labels.parquet")
    return path


def split_scans(spark, files_apart):
    """Read every file in a task of its own, or all files in one task."""
    spark.conf.set("spark.sql.files.openCostInBytes", "128m" if files_apart else "0")
    spark.conf.set("spark.sql.files.minPartitionNum", "8" if files_apart else "1")


@pytest.mark.parametrize("stage, left", [
    (corpus_pipeline.drop_toxic, lambda i: i % 5 != 0),
    (corpus_pipeline.drop_exact_copies, lambda i: i % 5 != 1 or i == 396),
    (corpus_pipeline.drop_near_copies, None)])
def test_stages_drop_the_same_documents_however_scans_are_split(spark, folder, stage, left):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    try:
        split_scans(spark, True)
        kept = stage(spark, docs, folder)
        split_scans(spark, False)
        found = [r.doc_id for r in kept.select("doc_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    if left:
        assert sorted(found) == [i for i in range(400) if left(i)]
    else:  # one of all copies and near copies stays, whichever comes first
        assert sorted(i for i in found if i % 5 in (3, 4)) == [i for i in range(400) if i % 5 in (3, 4)]
        assert sum(i % 5 in (1, 2) for i in found) == 1


def test_numbers_stay_with_documents_until_they_are_mixed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = corpus_pipeline.saved(corpus_pipeline.drop_exact_copies(spark, docs, folder), "first")
    second = corpus_pipeline.drop_near_copies(spark, first, folder)
    assert second.join(first, ["__row", "doc_id"]).count() == second.count() > 0
    assert corpus_pipeline.mix(spark, second, folder).columns == docs.columns


def test_sequences_hold_the_mixture_shard_by_shard(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.saved(corpus_pipeline.mix(spark, docs, folder), "mixed")
    found = corpus_pipeline.pack(spark, mixed, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = {}
    for row in mixed.select("doc_id", "text", F.spark_partition_id().alias("part")).collect():
        parts.setdefault(row.part, []).append((row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids))
    shards = {}
    for row in found:
        ids = np.frombuffer(bytes(row.ids), "<u2").tolist()
        assert len(ids) <= 2048
        texts = [[]]
        for i in ids:  # every document ends with id 0
            texts.append([]) if i == 0 else texts[-1].append(i)
        shards.setdefault(row.shard, []).extend(zip(row.documents, texts[:-1], strict=True))
    assert {n: sorted(own) for n, own in shards.items()} == {n: sorted(own) for n, own in parts.items()}
    assert len(found) == len({(r.shard, r.sequence_id) for r in found}) and len(shards) > 1


def test_empty_tables_and_null_columns(spark, folder):
    docs = spark.createDataFrame([(None, None, None), (None, None, None), (1, "a b", None)], "doc_id long, text string, source string")
    for rows, kept in ((docs, 2), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[:3]:
            rows = corpus_pipeline.saved(stage(spark, rows, folder), "stage")
        assert rows.count() == kept
        mixed = corpus_pipeline.saved(corpus_pipeline.mix(spark, rows, folder), "mixed")
        assert (corpus_pipeline.pack(spark, mixed, folder).count() > 0) == (mixed.count() > 0) == (kept > 0)
