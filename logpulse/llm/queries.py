"""The corpus operators with production parameters over the tables of a folder.

Each function takes the session and the folder and returns one row per row of
the table it works on.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import (
    decontamination,
    filter_audit,
    html_extraction,
    language_id,
    license_scan,
    merkle_manifest,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mixing,
    url_filter,
)
from logpulse.llm.common import read_table

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Which domain of the mixture a source belongs to; others form "other".
SOURCE_DOMAINS = {f"src{n}": "crawl" if n < 10 else "curated" for n in range(20)}
#: Sources that are new or unknown have a part of their own, so that none is left out.
DOMAIN_WEIGHTS = {"crawl": 0.6, "curated": 0.4, "other": 0.1}
#: Within every domain; any other language, or none, has the weight of ``ANY``.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, source_mixing.ANY: 0.05}
#: Within every language: all sources alike, so that a large one does not crowd out the rest.
SOURCE_WEIGHTS = {source_mixing.ANY: 1.0}
MIXTURE_WEIGHTS = {
    **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
    **{(source_mixing.ANY, lang): weight for lang, weight in LANGUAGE_WEIGHTS.items()},
    **{(source_mixing.ANY, source_mixing.ANY, source): weight for source, weight in SOURCE_WEIGHTS.items()},
}


def id_remainder(column: str, divisor: int):
    """CRC-32 of the id as text, modulo ``divisor``: a split that stays the same."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, and the items found."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlap(documents, read_table(spark, tables_dir, "benchmark"))
    words_in_spans = F.aggregate(
        "overlap.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["last"] - span["first"] + 1
    )
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        words_in_spans.alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside
    the held-out fifth."""
    held_out = id_remainder("doc_id", 5) == 0
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality_classifier.fit(documents, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for a training run that weighs domains, and the languages
    and sources within each, by fixed shares."""
    documents = read_table(spark, tables_dir, "documents")
    return mix_documents(documents).select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixture of ``source_mixture`` for any rows with the columns of documents."""
    domain = F.create_map(*(F.lit(x) for pair in SOURCE_DOMAINS.items() for x in pair))[F.col("source")]
    return source_mixing.mix(
        documents.withColumn("domain", F.coalesce(domain, F.lit("other"))),
        levels=["domain", "lang", "source"],
        weights=MIXTURE_WEIGHTS,
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out quarter."""
    held_out = id_remainder("doc_id", 4) == 2
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(documents.where(~held_out))
    return language_id.predict(documents.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.find_groups(documents, shingle_words=2)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(documents).drop("text")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of adaptive thresholds."""
    documents = read_table(spark, tables_dir, "documents")
    return quality_rules.judge(documents).drop("lang", "source")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.digest(documents)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language in every order: short (A) and
    repetitive texts (B), capitals (C), symbols (D) and copies (E); and how many good
    and toxic documents each of them costs."""
    failures = filter_audit.find_failures(read_table(spark, tables_dir, "documents"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filter_audit.audit(marked, "ABCDE", ["good", "toxic"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens that all
    hold the sources in the same proportions."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against the root of the dataset's manifest, after a fifth
    of the texts were changed to lower case: these must fail, if it changed them."""
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = merkle_manifest.row_digest(*columns[:-1], F.translate("text", ascii_uppercase, ascii_lowercase))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        merkle_manifest.row_digest(*columns).alias("leaf"),
        F.when(id_remainder("doc_id", 5) == 0, lowered).alias("changed"),
    )
    proven = merkle_manifest.build(documents, "source", ["doc_id"]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.digest(merkle_manifest.siblings(F.col("proof"))).alias("proof_sha256"),
        merkle_manifest.fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
