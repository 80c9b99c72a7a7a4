"""Queries that apply the text operators to a snapshot's tables, each a function of ``(spark, data_dir)``.

The snapshot contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset
of documents, ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Texts, token ids and centroids are reported as digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    posexplode_outer,
    sha2,
    size,
    trim,
    try_sum,
    when,
)

from tallyhouse.llm import quality, toxicity
from tallyhouse.llm.clustering import cluster_vectors
from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.encoding import resolve_tokenizer_path
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.html.extraction import train_extractor, with_main_text
from tallyhouse.llm.jaccard import find_jaccard_components
from tallyhouse.llm.language import train_language_model, with_language
from tallyhouse.llm.packing import pack_mixture
from tallyhouse.llm.phrases.collocations import find_collocations
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.texts import normalize_whitespace
from tallyhouse.llm.token_counts import paragraph_sections, with_token_counts
from tallyhouse.llm.urls.aliases import classify_urls
from tallyhouse.llm.urls.rules import build_rule_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_TOKEN_ID = 1
# Holdout splits as (remainder, divisor). These documents are excluded from training and used for evaluation.
LANGUAGE_HOLDOUT = HELD_OUT_OF_QUALITY = 2, 4
TOXICITY_HOLDOUT = 0, 5
# URL filter rules for the crawl, each a host followed by a path prefix.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
COLLOCATIONS_PER_LANGUAGE = 2_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(remainder: int, divisor: int) -> Column:
    """Return the holdout predicate: the CRC-32 of ``doc_id`` as a string, modulo ``divisor``, equals ``remainder``."""
    return crc32(col("doc_id").cast("string")) % divisor == remainder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and report the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = with_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select("doc_id", "contamination.*")
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per paragraph, tokenizing each document as a whole. Documents with no paragraphs get a null row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    token_counts_df = with_token_counts(
        docs, tokenizer_path, docs["text"], paragraph_sections
    )
    paragraphs_df = token_counts_df.select(
        "doc_id",
        col("tokens.n_tokens").alias("doc_tokens"),
        col("tokens.n_outside").alias("doc_tokens_outside"),
        posexplode_outer("tokens.sections").alias("paragraph", "section"),
    )
    return paragraphs_df.select(
        "doc_id",
        "paragraph",
        col("section.start").alias("char_start"),
        col("section.end").alias("char_end"),
        *[
            coalesce(f"section.{name}", lit(0)).alias(name)
            for name in ("n_tokens", "n_crossing")
        ],
        "doc_tokens",
        "doc_tokens_outside",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that also occur earlier in the corpus."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(normalize_whitespace(col("kept_text")))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_mixture`` with the corpus's own source mixture and add a checksum of each segment's token ids."""
    segments_df = pack_mixture(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        end_token=END_OF_DOCUMENT_TOKEN_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_columns = "doc_tokens", "sequence_id", "offset"
    return segments_df.select(
        "doc_id", "start", "length", checksum, *placement_columns, "source", "token_ids"
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, each matching the corpus's source mixture."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact duplicates, after whitespace normalization."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = held_out(*LANGUAGE_HOLDOUT)
    predictions_df = with_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_holdout))
    )
    predicted_language = col("language.lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), predicted_language, "language.score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = with_main_text(pages, train_extractor(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranking model on 75% of the quality labels and score every document."""
    is_holdout = held_out(*HELD_OUT_OF_QUALITY)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", "quality")
    )
    features = quality.extract_quality_features(
        read_table(spark, data_dir, "documents")
    )
    model = quality.train_ranking_model(
        features, quality.build_preference_pairs(labels)
    )
    scored_df = quality.score_quality(features, model, labels=labels).withColumnRenamed(
        "id", "doc_id"
    )
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the grammar-based toxicity model on ``docs`` using 80% of the snapshot's toxicity labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~held_out(*TOXICITY_HOLDOUT)
    )
    return toxicity.train_toxicity(docs, labels.select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on the abusive clauses it contains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = toxicity.with_toxicity_score(
        docs, toxicity_model(docs, data_dir), output="score"
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out(*TOXICITY_HOLDOUT).alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its longest matching rule, falling back to the rules for its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        build_rule_table(spark, allow=ALLOWED_URLS, block=BLOCKED_URLS),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the 64-dimensional embeddings to eight clusters, reporting centroid distances and cluster statistics."""
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"),
        clusters=8,
        dimensions=64,
        rounds=10,
        seed=3,
    )
    total_inertia = result.clusters.agg(
        when(count("inertia") == count("*"), try_sum("inertia"))
    ).first()[0]
    cluster_stats_df = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined_df = result.assignments.join(broadcast(cluster_stats_df), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", *cluster_stats_df.columns[1:]
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two- and three-word collocations per language, with the counts used to score them."""
    collocations_df = find_collocations(
        read_table(spark, data_dir, "documents"), top=COLLOCATIONS_PER_LANGUAGE
    )
    return collocations_df.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")
