"""The corpus operators applied to the tables of one folder.

Each job reads whole tables and returns one row per document, conversation, page
or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm import chat, credentials, decontamination, html_text, language, mixing, near_duplicates, quality_model, quality_rules, repair, tokens, toxicity, whitening
from decklens.llm.tables import held_out
from decklens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_duplicates.near_duplicate_groups(spark, read_table(spark, tables_dir, "documents")).drop("text_hash")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(spark, read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and kinds of the secrets in every document."""
    found = credentials.find_credentials(spark, read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in credentials.KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != credentials.KINDS[3])
    return found.select("doc_id", *counts, F.sha2(credentials.listed(base), 256).alias("base_sha256"), credentials.listed(F.col("spans")).alias("spans"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What the formatted conversations read back to: their turns, and the text that is trained on.

    The latter is put together from the examples, one row per assistant reply.
    """
    formatted = chat.format_conversations(turns)
    turn_text = F.transform(chat.read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", "formatted", "examples", turn_text.alias("turns"))
    read = read.select("conv_id", "formatted", "examples", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = ["n_turns", "turns_sha256", "formatted_chars"]
    examples = chat.write_out(read, whole).select("conv_id", *whole, F.struct("example", chat.unescaped(F.col("reply")).alias("reply")).alias("e"))
    trained = examples.groupBy("conv_id").agg(*(F.first(c).alias(c) for c in whole), F.count("e.example").alias("n_examples"),
                                              F.array_join(F.array_sort(F.collect_list("e"))["reply"], "").alias("trained"))
    return trained.select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                          F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars", "n_examples")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep."""
    return quality_rules.judge_quality(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(spark, documents.where(~held_out(F.col("doc_id"))))
    named = language.identify_languages(spark, documents.select("doc_id", "text"), model)
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality_model.fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality_model.score_quality(spark, documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    found = decontamination.find_contamination(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_hash")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return tokens.count_tokens(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside the held-out third."""
    documents, out = read_table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), parts=3, part=1)
    model = toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~out))
    scored = toxicity.score_toxicity(spark, documents.select("doc_id", "text"), model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the leading components of all of them."""
    whitened = whitening.whiten_embeddings(spark, read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def repaired_chats(spark: SparkSession, conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults of the ``turns`` of some ``conversations(conv_id)``, and cost, edits and digest of their repair; without turns there is nothing to repair."""
    report, repaired = repair.repair_conversations(spark, turns)
    digests = repair.conversation_digests(repaired)
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    told = asked.join(report, F.col("asked").eqNullSafe(report["conv_id"]), "left").drop("conv_id")
    told = told.join(digests, F.col("asked").eqNullSafe(digests["conv_id"]), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return told.select(F.col("asked").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
