"""One function per question asked of the shared corpus tables.

Each takes ``(spark, root)``, where ``root`` holds one Parquet table per name,
and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanevault.llm import compression_quality, mixing, quality_rules, repeats, resampling, simhash, token_files, trie_bpe, url_filter, vector_graph, warc, word_passages
from lanevault.sources.tables import read_table

#: The crawl policy: rule and verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Wanted shares of the tokens in the training mixture.
DOMAIN_WEIGHTS = {"good": 0.97, "poor": 0.025, "toxic": 0.005}
#: The id that closes each document in the token files.
END_TOKEN = 2


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the URL policy blocks, aliases included."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def rate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are unusual for their language and source, with the counts behind it."""
    judged = quality_rules.judge_quality(read_table(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"quality.{c}" for c in [*counts, "base_failed", "kept"]])


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def _definition(tokenizer_dir: str | None, name: str) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the binary files, read back from them."""
    docs = read_table(spark, root, "documents")
    files = token_files.write_token_files(docs, _definition(tokenizer_dir, "byte_bpe_50k.json"), END_TOKEN)
    return token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString())


def encode_by_trie(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return trie_bpe.digests(read_table(spark, root, "documents"), _definition(tokenizer_dir, "word_bpe_49k.json"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being good text; a third of all ids is held out of the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = compression_quality.fit(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), compression_quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the WARC archives of all crawled pages hold, read back from them."""
    return warc.read_archives(warc.write_archives(read_table(spark, root, "pages")))


def drop_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the long strings that occur more than once in the corpus."""
    result = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    n_removed = F.col("repeats.n_bytes") - F.length("repeats.kept")
    digest = F.sha2("repeats.kept", 256).alias("kept_sha256")
    return result.select("doc_id", "repeats.n_bytes", n_removed.alias("n_removed"), "repeats.n_spans", digest)


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic texts, else good or poor ones by their quality label."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise(quality).alias("domain"))


def mix_domains(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text get their shares of the tokens."""
    labels = label_domains(read_table(spark, root, "labels"))
    rates = mixing.mixing_rates(read_table(spark, root, "documents"), labels, DOMAIN_WEIGHTS)
    chances = [F.col("chances")[k].alias(f"{domain}_chance") for k, domain in enumerate(DOMAIN_WEIGHTS)]
    return rates.select("doc_id", F.col("tokens").cast("long").alias("n_words"), *chances, "rate")


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The quarter of all documents drawn to resemble the benchmark's texts."""
    drawn = resampling.draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def keep_first_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one, or its own beginning, holds."""
    kept = word_passages.keep_first_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, out of all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vec"))
    index = vector_graph.build_index(vectors, neighbours=5)
    return vector_graph.search(index, vectors.where(F.col("vec_id") % 50 == 0), neighbours=5)
