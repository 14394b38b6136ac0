"""The operators applied to a folder of tables, one ``<name>.parquet`` each.

Every job is ``(spark, base) -> DataFrame`` over whole tables. Tokenizer files
are read from the folder in the environment variable ``TOKENIZER_DIR`` unless
another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightcheck.llm import (chat, decontaminate, language, markov, packing, passages, pivots, runs, search, simhash,
                              token_codes, toxicity, warc)

SEQUENCE = 4096
TOXIC = 0.7


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_fold(docs: DataFrame) -> DataFrame:
    """Adds ``held_out``: true for the third of the documents that no model learns from."""
    return docs.withColumn("held_out", F.coalesce(F.expr("crc32(string(doc_id)) % 3 = 1"), F.lit(False)))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 4096 tokens."""
    return pack_texts(table(spark, base, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    cut = packing.pieces(docs, tokenizer("word_bpe_49k.json"), 1, SEQUENCE)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE)


def chat_texts(spark: SparkSession, base: str) -> DataFrame:
    """Training text of every conversation that isn't the beginning of a longer one."""
    return chat.render(chat.maximal(table(spark, base, "conversations")))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Every document's ids as read back from token files: place, number and checksum."""
    directory = token_codes.write_tokens(table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"), 0)
    return token_codes.read_tokens(directory).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = with_fold(table(spark, base, "documents").select("doc_id", "text"))
    scored = toxicity.score(docs, toxicity.train(docs.where("NOT held_out"), table(spark, base, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def language_models(docs: DataFrame) -> dict:
    """Models of the languages in ``docs``, from the documents that aren't held out."""
    return language.train(with_fold(docs).where("NOT held_out AND doc_id IS NOT NULL"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language of every document and the shares of all its languages."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    found = language.identify(with_fold(docs), language_models(docs))
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated(table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from web archives, equal pages stored once."""
    records = warc.read_records(warc.write_archive(table(spark, base, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which items."""
    found = decontaminate.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of those close to it."""
    found = simhash.near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links of every embedding to close ones of its label, and the one kept of each group."""
    found = pivots.near_duplicates(table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return search.search(table(spark, base, "documents"), table(spark, base, "benchmark"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document under a language model learnt from six sevenths of them."""
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 7 = 2"), F.lit(False))
    docs = table(spark, base, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return markov.score(docs.withColumn("learn", ~F.col("held_out")), "learn").drop("learn")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of repetitions in every text, the longest one, and checksums of all of them and of the text without them."""
    found = runs.collapse(docs.select("doc_id", "text"))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("r", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("r.start")).alias("start"), "r.length",
        (-F.col("r.period")).alias("period"), F.expr("1000 * r.length div -r.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
