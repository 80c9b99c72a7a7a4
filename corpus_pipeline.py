"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
snapshot directory, which also contains the labels and the benchmark. All stages but the last preserve the input
schema. Toxicity filtering runs first so that deduplication cannot keep a toxic document over a clean near-duplicate.
Exact deduplication runs before near-deduplication because it is cheaper.

Null text is treated as empty: it is non-toxic, a duplicate of every other empty text, and one token long. Rows with
a null id are never treated as duplicates. The two deduplication stages keep or drop rows that share an id together;
the other stages process each row independently. Ties between duplicates go to the smallest id. Texts are never
truncated. Extra columns, whatever their names, pass through until packing. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.cluster import materialize_and_clean_shuffle
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.queries import pack_documents, read_table, toxicity_model
from tallyhouse.llm.toxicity import drop_toxic_rows
from tallyhouse.sources.scratch import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the documents' labels and drop the documents it flags."""
    return drop_toxic_rows(docs, toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical after whitespace normalization, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.75)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its position and token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
