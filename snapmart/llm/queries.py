"""Corpus processing jobs. Each takes ``(spark, source)``, where ``source`` holds Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import mixing, url_filters
from snapmart.llm.jaccard_join import link_near_duplicates
from snapmart.llm.language_id import fit_language_model
from snapmart.llm.line_templates import TemplateTree
from snapmart.llm.packing import pack_documents
from snapmart.llm.quality_classifier import CoTraining
from snapmart.llm.quality_rules import score_documents
from snapmart.llm.tokens import vocabulary_path
from snapmart.llm.url_filters import ALLOW, BLOCK
from snapmart.operators.sizing import materialize

# The crawl's site policy: host, path and verdict.
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Gambling, pharmaceutical and adult spam, and pages that have no content of their own.
BLOCKED_PATTERNS = (
    *(
        "^casino^",
        "^bets^",
        "^betting^",
        "^poker^",
        "^pills^",
        "^viagra^",
        "^porn^",
        "^xxx^",
    ),
    *("/wp-login.php^", "/wp-admin/", "/cart/*checkout^", "^sessionid="),
)

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is high quality by co-training on ``labels``."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return CoTraining().score(docs, labels)


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Site rules override spam patterns."""
    sites = _create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _create_literal_df(
        spark, [(p, BLOCK) for p in BLOCKED_PATTERNS], "pattern", "verdict"
    )
    rules = url_filters.compile_site_rules(sites).union(
        url_filters.compile_pattern_rules(patterns)
    )
    pages = read_table(spark, source, "pages").select("page_id", "url")
    return url_filters.classify_urls(pages, rules).drop("url")


def sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, source, "documents")
    chunks = pack_documents(docs, vocabulary_path(VOCABULARY), END_ID, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return chunks.select("doc_id", "start", "length", checksum, *position_cols)


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words selected per document, with source weights 1, 2, 3, 1, ..."""
    doc_sizes = mixing.with_word_count(read_table(spark, source, "documents"))
    doc_sizes = materialize(doc_sizes.select("doc_id", "source", "size")).frame
    selection = mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes)
    ).selection()
    return selection.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return TemplateTree().drop_recurring_lines(docs)


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, source, "documents")
    return link_near_duplicates(docs, shingle_words=4, threshold=0.85)


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out from training."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = read_table(spark, source, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs.drop("lang")).drop("text")


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and the result of the weighted quality rules."""
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_documents(read_table(spark, source, "documents"))
    return scored.select(
        *leading_cols, "base_failed", "kept", "posterior", "objections"
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    structs = (
        F.struct(*(F.lit(v).alias(name) for name, v in zip(columns, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
