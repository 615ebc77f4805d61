"""Build a training mix from raw documents: filter by language, remove near-duplicates and
benchmark contamination, redact PII, and mix the sources.

Each stage takes the full output of the previous stage. Results are written to the shared directory
and read back, so losing an executor only requires recomputing part of one stage. Every stage except
the last preserves its input columns and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import Benchmark, drop_contaminated
from riskloom.llm.languages import LanguageIdentifier, keep_identified
from riskloom.llm.mixing import CorpusMix, assign_cyclic_weights
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.personal_data import PersonalDataTagger
from riskloom.llm.queries import SOURCE_WEIGHTS, read_corpus_table, is_held_out
from riskloom.workspace import scratch_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no confidently identified language."""
    return keep_identified(docs, LanguageIdentifier.fit(docs.where(~is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` table item. Documents with no words are kept."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = docs.withColumn("text", PersonalDataTagger.fit(docs).redacted("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return shuffled training text blocks, ignoring duplicate rows and documents with no words."""
    return CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).blocks()


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
