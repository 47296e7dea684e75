"""The corpus jobs over the standard tables: documents, benchmark, labels and pages.

Each function takes (spark, tables_dir), runs one operator over whole tables
and reports its result per document, with digests instead of texts or ids.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, decontaminate, id_coding, lexical, line_dedup, lm_score, merkle, packing, quality,
                         simhash, token_files, tokens, toxicity, warc)
from tessera.llm.common import default_tokenizer, send_small_batches, stored_compactly, word_tokenizer
from tessera.session import cut_lineage, scratch_path
from tessera.tables import read_table


def _long_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_small_batches(spark)
    return read_table(spark, tables_dir, name)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents checked for passages of benchmark items: words hit and items found."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = F.col("leaks")
    return found.select("doc_id", leaks["n_words"].alias("n_words"), leaks["n_hit"].alias("n_hit"),
                        F.size(leaks["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
                        (leaks["n_hit"] > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens: one row per piece."""
    docs = _long_rows(spark, tables_dir, "documents")
    pieces = packing.pack(stored_compactly(tokens.encode_documents(docs, default_tokenizer(), end_id=1), "ids"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_long_rows(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures, and whether the limits of its language and source keep it."""
    docs = _long_rows(spark, tables_dir, "documents")
    measured = cut_lineage(quality.measure(docs).select("doc_id", "lang", "source", "quality"), "quality")
    limits = cut_lineage(quality.group_limits(measured), "quality-limits")
    judged = quality.judge(measured, limits)
    return judged.select("doc_id", *[F.col("quality")[m].alias(m) for m in quality.MEASURES if m != "n_lines"],
                         quality.base_failed().alias("base_failed"), "kept")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after the removal of lines that many of them share: lines before, lines dropped, digest."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    lines = F.col("lines")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", lines["n_lines"].alias("n_lines"), lines["n_dropped"].alias("n_dropped"),
        F.sha2(lines["text"].cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record."""
    folder = scratch_path(spark, "archive")
    warc.write_bundles(_long_rows(spark, tables_dir, "pages"), folder)
    records = warc.read_bundles(spark, folder, payloads=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than all documents, per token."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("key"), (F.col("quality") == 1).alias("good"))
    scored = lm_score.score_by_halves(
        lm_score.encode(docs, default_tokenizer(), stored=False), F.col("good"), F.col("doc.doc_id"),
        lm_score.vocabulary_size(default_tokenizer()), size=docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, labels=good)
    return scored.select("doc_id", "score.n_tokens", F.col("score.difference").alias("score"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted from flat token files without an index."""
    end_of_text, folder = 50256, scratch_path(spark, "flat-tokens")
    docs = _long_rows(spark, tables_dir, "documents")
    ids = tokens.encode_documents(docs, default_tokenizer(), end_of_text, plain_specials=True)
    order = token_files.write_flat_files(ids, folder)
    counted = token_files.count_tokens(token_files.list_flat_files(spark, folder), end_of_text)
    named = counted.withColumn("file", F.element_at(F.split("path", "/"), -1))
    return named.join(order, ["file", "ordinal"]).select("doc_id", "file", "ordinal", "start", "n_tokens")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to frequency-coded files and read back: place, number and checksum."""
    folder = scratch_path(spark, "token-ids")
    ids = tokens.encode_documents(_long_rows(spark, tables_dir, "documents"), default_tokenizer(), end_id=0)
    id_coding.write_id_files(stored_compactly(ids, "ids"), folder)
    return id_coding.read_id_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the held-out fifth."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(toxicity.training_rows(docs, read_table(spark, tables_dir, "labels")))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))

def table_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hash tree over the documents by source, tried out on altered copies.

    Every document is proved against the root. In about a fifth of them the
    text's capital letters are turned small first, so their proof must fail if
    there were any.
    """
    docs = _long_rows(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                     F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.row_digest(*fields, "text").alias("leaf"),
                         merkle.row_digest(*fields, altered).alias("found_leaf"))
    tree = merkle.build(leaves)
    manifest = F.col("manifest")
    checked = tree.select("doc_id", "leaf", manifest["subroot"].alias("subroot"), manifest["root"].alias("root"),
                          merkle.proof_digest(manifest["path"]).alias("proof_sha256"),
                          merkle.fold(F.col("found_leaf"), manifest["path"]).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text encoded as word-level BPE ids and decoded again: number of ids and both digests."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, word_tokenizer()).drop("text")
    decoded = bpe.decode_ids(encoded, word_tokenizer())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by the terms they share."""
    docs = _long_rows(spark, tables_dir, "documents").select("doc_id", "text")
    return lexical.search(docs, read_table(spark, tables_dir, "benchmark"))
