"""From raw documents to token ids: the stages of the training-data pipeline, in order.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes each stage's result to the
shared folder as Parquet and hands it to the next, so that a lost executor costs no
more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanevault.llm import mixing, quality_rules, repeats, simhash, storage, trie_bpe
from lanevault.llm.jobs import label_domains
from lanevault.sources.tables import read_table

#: Wanted shares of the tokens. Poor text has none: the quality rules have removed it.
DOMAIN_WEIGHTS = {"good": 0.995, "toxic": 0.005}
#: Bytes of the shortest repeated passage that is cut: about 50 short words.
PASSAGE = 250


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are usual for their language and source."""
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text", "lang", "source")
    return quality_rules.judge_quality(rows).where("quality.kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, the one with the least doc_id."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the long passages that occur more than once; a letter cut in half goes, too."""
    cut = repeats.remove_repeats(docs, length=PASSAGE)
    untouched = F.col("repeats.n_spans") == 0
    text = F.when(untouched, F.col("text")).otherwise(repeats.whole_letters(F.when(~untouched, F.col("repeats.kept"))))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("repeats")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents used as often as the wanted shares of good and toxic text ask."""
    labels = label_domains(read_table(spark, root, "labels"))
    rates = mixing.mixing_rates(docs, labels, DOMAIN_WEIGHTS, examples=read_table(spark, root, "documents"))
    return mixing.apply_rates(docs, rates)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return trie_bpe.encode_documents(docs.select("doc_id", "text"), file.read()).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = storage.new_folder(spark, "pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
