"""Queries that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from weirstone.llm import production
from weirstone.llm.corpus import row_key, sanitise_text
from weirstone.llm.decontamination import flag_contaminated
from weirstone.llm.main_text import extract_main_text, learn_weights
from weirstone.llm.minhash import SimilaritySettings
from weirstone.llm.near_duplicates import find_near_duplicate_groups
from weirstone.llm.packing import pack_documents
from weirstone.llm.pii import replace_personal_data
from weirstone.llm.quality import quality_score, train_quality_classifier
from weirstone.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from weirstone.llm.token_counts import count_tokens
from weirstone.llm.top_k import quantise, top_k_search
from weirstone.llm.url_filter import classify_urls, extract_path
from weirstone.llm.vocabulary import load_vocabulary
from weirstone.operators.joins import join_summary
from weirstone.sources.datasets import read_dataset


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_personal_data(
        _read_texts(spark, data_dir), production.get_surrogate_key(spark)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), load_vocabulary(production.PACKING_VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    with_counts = count_tokens(
        _read_texts(spark, data_dir), load_vocabulary(production.COUNTING_VOCABULARY)
    )
    n_bytes = octet_length(sanitise_text()).cast("bigint").alias("n_bytes")
    over_limit = (col("n_tokens") > production.CONTEXT_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", n_bytes, "n_tokens", over_limit)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilaritySettings(percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    texts = _read_texts(spark, data_dir)
    model = train_quality_classifier(
        texts, read_dataset(spark, data_dir, "labels").filter(~production.is_held_out())
    )
    scored = texts.select(
        "doc_id",
        production.is_held_out().alias("held_out"),
        quality_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= production.MIN_QUALITY).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_dataset(spark, data_dir, "pages")
    extracted = extract_main_text(pages, learn_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the rules, falling back to its path template.

    A page's path ends with the ID of its source document, so that document's quality is used as the page's label.
    """
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)(?:/|\.html)?$", 1).try_cast(
        "bigint"
    )
    pages = read_dataset(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read_dataset(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    verdicts = classify_urls(
        join_summary(pages, labels.dropna(), ["doc_id"]),
        col("quality") == 0,
        production.URL_RULES,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, ranked by quantised inner product."""
    vectors = quantise(read_dataset(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text.

    A repeated passage of over 50 words is not removed if it is shorter than 400 bytes or its whitespace differs.
    ``n_passage_bytes`` counts the bytes in all repeated passages of over 50 words, whether or not they are removed.
    """
    texts = _read_texts(spark, data_dir)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    removal_stats = remove_repeats(texts).select(
        row_key().alias("row_key"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    passages = find_repeats(
        texts, RepeatSettings(production.MIN_PASSAGE_WORDS, in_words=True)
    )
    span_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    passage_sizes = passages.select("row_key", span_bytes.alias("n_passage_bytes"))
    return (
        removal_stats.join(passage_sizes, "row_key", "left")
        .drop("row_key")
        .fillna(0, "n_passage_bytes")
    )
