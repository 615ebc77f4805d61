"""Predefined queries that apply each operator to a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import Benchmark, find_leaks
from riskloom.llm.languages import LanguageIdentifier, identify_languages
from riskloom.llm.mixing import CorpusMix, assign_cyclic_weights
from riskloom.llm.near_duplicates import cluster_near_duplicates
from riskloom.llm.neighbours import find_nearest_neighbours
from riskloom.llm.personal_data import (
    PATTERN_KINDS,
    PersonalDataTagger,
    find_personal_data,
)
from riskloom.llm.quality import QualityGrader, grade_documents
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.secret_scan import GENERIC_RULES, find_secrets
from riskloom.llm.spans import format_spans
from riskloom.llm.warc_reader import read_archives
from riskloom.llm.warc_writer import extract_page_id, payload_digest, write_archives
from riskloom.sources.tables import Tables, read_table
from riskloom.workspace import scratch_path

# Ordinal grades derived from the quality and toxic labels.
JUNK, TOXIC, CLEAN = range(3)
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, Tables(spark, data_dir).path(name))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% test split that is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _build_span_report(
    detections: DataFrame, pattern_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest of the pattern-matched spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's leaked benchmark item count and its closest match with offsets."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    leaks = find_leaks(read_corpus_table(spark, data_dir, "documents"), benchmark)
    closest = F.get(
        F.array_sort("leaks", lambda left, right: left.edits - right.edits), 0
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *[
            closest[field].alias(field)
            for field in ("item_id", "edits", "start", "end")
        ],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in duplicate passages and a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        F.size("repeats").alias("n_repeats"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) detected in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(documents, PersonalDataTagger.fit(documents))
    return _build_span_report(detections, PATTERN_KINDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and flag the representative to keep."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record.

    For response records, size and digest are computed from the payload. Revisit records have no
    payload, so the original's size and digest are taken from their headers.
    """
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    size = F.when(is_revisit, F.col("http_headers")["content-length"].cast("bigint"))
    digest = F.when(
        is_revisit, F.substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        size.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        digest.otherwise(payload_digest("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.fit(documents.where(~is_held_out()))
    return identify_languages(documents, identifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "family",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of all sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return CorpusMix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    detections = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(detections, [rule.kind for rule in GENERIC_RULES])


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk, toxic, clean) and whether it is likely clean."""
    documents = read_corpus_table(spark, data_dir, "documents")
    grade = (
        F.when(F.expr("quality = 0"), JUNK)
        .when(F.expr("quality = 1 AND toxic = 1"), TOXIC)
        .when(F.expr("quality = 1 AND toxic = 0"), CLEAN)
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    grader = QualityGrader.fit(documents, ratings.where(~is_held_out()))
    return grade_documents(documents, grader, min_grade=CLEAN)
