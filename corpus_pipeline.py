"""Turn raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the
next stage's ``docs``, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.files import FileSystem
from snapmart.llm import mixing
from snapmart.llm.jaccard_join import drop_near_duplicates
from snapmart.llm.line_templates import TemplateTree
from snapmart.llm.packing import pack_documents
from snapmart.llm.quality_rules import keep_good_documents
from snapmart.llm.queries import END_ID, SEQUENCE_LENGTH, VOCABULARY, read_table
from snapmart.llm.tokens import vocabulary_path
from snapmart.session import build_session, make_unique_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(docs.select(*COLUMNS))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and drop documents left blank as a result."""
    stripped_df = TemplateTree().drop_recurring_lines(docs.select(*COLUMNS))
    changed = F.col("n_dropped_lines") > 0
    return _update_char_counts(
        stripped_df.where(~changed | F.col("text").rlike(r"\S")), changed
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at Jaccard 0.8 on 5-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to weights 1, 2, 3, 1, ... at the same total word count."""
    counted_df = mixing.with_word_count(docs.select(*COLUMNS))
    mixed_df = mixing.mix_sources(
        counted_df, mixing.assign_cyclic_weights(counted_df)
    ).documents()
    return _update_char_counts(mixed_df, F.col("is_cut"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows. Return each chunk with its token ids and sequence position."""
    return pack_documents(docs, vocabulary_path(VOCABULARY), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage is checkpointed to ``<output>/<stage name>``. ``output`` defaults to a new path in
    the shared directory. Rerunning with the same ``output`` skips the completed stages.
    Columns outside the ``documents`` schema are dropped. See each operator for how it handles
    nulls, duplicate rows and empty tables.
    """
    output = output or make_unique_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, output)
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        if not fs.exists(stage_path):
            temp_path = make_unique_path(spark, f"_{name}", below=output)
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            fs.rename_unless_taken(temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _update_char_counts(docs: DataFrame, changed: Column) -> DataFrame:
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.source, args.output)
