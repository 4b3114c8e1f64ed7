"""Jobs of the text operators over a folder of tables: each takes ``(spark, tables)`` and covers every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm import alignment, archives, decontamination, language_id, manifest, ngram_join, packing, page_text, repeats, token_lengths, top_k, toxicity
from sendwise.session import scratch_path


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return packing.pack_documents(table(spark, tables, "documents"), default_tokenizer())


def token_length_totals(spark: SparkSession, tables: str) -> DataFrame:
    """How many documents and tokens each context limit keeps."""
    return token_lengths.context_limits(token_lengths.length_histogram(table(spark, tables, "documents"), default_tokenizer()))


def fold(count: int) -> Column:
    """A document's fold of ``count``, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the documents takes no part in learning."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents takes no part in learning."""
    docs = table(spark, tables, "documents")
    model = language_id.fit_languages(docs.where(fold(4) != 2))
    return language_id.identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that stand in training documents, with how much of question and answer does."""
    items = decontamination.split_question_answer(table(spark, tables, "benchmark"))
    return decontamination.find_leaks(table(spark, tables, "documents"), items)


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return ngram_join.link_documents(table(spark, tables, "documents"), 4, (85, 100))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(table(spark, tables, "pages"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What the archives of all web pages hold, read back after writing them to the shared folder."""
    written = archives.write_archives(table(spark, tables, "pages"), scratch_path(spark, "archives"))
    return archives.read_archives(written, with_html=False)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_k.top_k(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a hash tree by language, and what the root becomes if a seventh of them are tampered with.

    Tampering adds 1 to n_chars. Each tampered document is checked on its own, against the root of all others untouched.
    """
    before, after = ("doc_id", "source", "lang", "n_chars", "text"), F.col("n_chars") + 1
    changed = manifest.row_digest([after if c == "n_chars" else F.col(c) for c in before])
    leaves = table(spark, tables, "documents").select(
        "doc_id", "lang", manifest.row_digest([F.col(c) for c in before]).alias("leaf"), F.when(fold(7) == 0, changed).alias("seen")
    )
    proven = manifest.build_manifest(leaves.withColumn("seen", F.coalesce("seen", "leaf")), "lang", "doc_id")
    versions = manifest.copy_versions(proven, "seen")

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    folded = F.when(F.size("copies") > 0, F.element_at("copies", -1)).otherwise(F.col("seen"))
    beside = F.concat_ws("", F.transform("path", lambda x: text(x["digest"])))
    return versions.select(
        "doc_id",
        *(text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(beside, 256).alias("proof_sha256"),
        text(folded).alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    second = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.align_documents(table(spark, tables, "documents"), default_tokenizer(), second, keep=digest).withColumnRenamed("groups", "groups_sha256")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    cut = repeats.cut_repeats(table(spark, tables, "documents"))
    removed = (F.col("n_bytes") - F.length("kept")).cast("long")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
