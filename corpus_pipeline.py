"""Five-stage pipeline from raw documents to training tokens. Each stage processes the previous stage's full output.

Every stage takes a Spark session, the documents and the input directory containing the labels and the benchmark. All
stages except the last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from quorate.llm.decontamination import find_contamination
from quorate.llm.frames import steps
from quorate.llm.jaccard_join import drop_near_duplicates
from quorate.llm.line_templates import drop_recurring_lines
from quorate.llm.piece_lattice import load_vocabulary
from quorate.llm.piece_sampling import sample_segmentations
from quorate.llm.quality import score_quality
from quorate.llm.queries import train_quality_model, read_table
from quorate.session import materialize


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that an operator's output columns cannot overwrite the input columns."""
    return docs.select(struct("*").alias("doc"))


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality, or that have null text or no words."""
    scored_df = score_quality(
        _pack_rows_as_struct(docs), train_quality_model(spark, sf_dir), text="doc.text"
    )
    return scored_df.filter("selected").select("doc.*")


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate and repeated passages, update ``n_chars``, and drop documents left blank as a result.

    The first text containing a line keeps it. Otherwise every member of a large near-duplicate group would lose all
    its lines before the next stage could keep one. Near duplicates of that text also keep its passages so that the
    next stage can still detect them. Null and empty texts pass through unchanged, duplicate rows count as one text
    and get the same result, and long texts are not truncated.
    """
    texts_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )
    cleaned_df = drop_recurring_lines(texts_df, keep_first=True)
    is_unchanged = col("n_lines_dropped") == 0
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("text"))
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Full texts are compared. Null texts and texts with no words never match another document. Duplicate rows are
    reduced to one, and ties on ID are broken by the text hash.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item anywhere in their text.

    Rows are checked independently, so duplicates get the same result. Null and empty texts have no words and are kept.
    """
    flagged_df = find_contamination(
        _pack_rows_as_struct(docs),
        read_table(spark, sf_dir, "benchmark"),
        text="doc.text",
    )
    return flagged_df.filter(size("hit_words") == 0).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled segmentations and flag whether they all decode back to the original.

    The output columns ``samples`` and ``round_trip`` overwrite any existing columns with those names. A null or empty
    text gets one empty segmentation, and duplicate rows get identical samples. Long texts are encoded in full, in
    one-megabyte chunks.
    """
    return sample_segmentations(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality", select_by_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *initial_stages, last_filter, encoding_stage = (stage for _, stage in STAGES)
    with steps(spark) as checkpoint:
        for stage in initial_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        docs = materialize(last_filter(spark, docs, sf_dir), "clean-documents")
    return encoding_stage(spark, docs, sf_dir)
