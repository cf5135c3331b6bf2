"""Queries that run each corpus operator on its full table in an input directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from quorate.llm.collocations import mine_collocations, get_top_collocations
from quorate.llm.decontamination import find_contamination
from quorate.llm.embedding_dedup import find_embedding_duplicates
from quorate.llm.jaccard_join import jaccard_join
from quorate.llm.license_scan import BASE_PHRASES, find_licenses
from quorate.llm.line_templates import drop_recurring_lines
from quorate.llm.piece_lattice import load_vocabulary
from quorate.llm.piece_sampling import sample_segmentations
from quorate.llm.quality import QualityModel, fit_quality, score_quality
from quorate.llm.secret_scan import BASE_RULES, find_secrets
from quorate.llm.site_templates import extract_main_text
from quorate.llm.toxicity import fit_toxicity, score_toxicity
from quorate.llm.warc import read_warc, write_warc
from quorate.session import new_scratch_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
FOLDS = 5
# From worst to best: low quality, high quality but toxic, and high quality and non-toxic.
GRADES = JUNK, TOXIC, SOUND = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return whether a document is in the fold excluded from all training. Documents with a null id have no label."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on ``data_dir``, mapping its quality and toxicity labels to the three ``GRADES``."""
    is_high_quality = col("quality") == 1
    grade = (
        when(col("quality") == 0, JUNK)
        .when(is_high_quality & (col("toxic") == 1), TOXIC)
        .when(is_high_quality & (col("toxic") == 0), SOUND)
    )
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality(read_table(spark, data_dir, "documents"), ratings, len(GRADES))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document, keeping repeated passages in their first document."""
    cleaned_df = drop_recurring_lines(
        read_table(spark, data_dir, "documents"), keep_first_passage=True
    )
    return cleaned_df.select("doc_id", "text", "n_lines_dropped")


def piece_samples(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample distinct segmentations of each document and report whether they all decode back to its text."""
    sampled_df = sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
    return sampled_df.select("doc_id", "samples", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, _read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_parts")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of grading above ``JUNK``, and whether to keep it."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    is_kept = col("selected").alias("kept")
    is_held_out = _is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", is_kept, "expected_grade", "tail_probability", is_held_out
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``output``, then read back each record's metadata."""
    output_dir = output or new_scratch_path(spark, "web-archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language among phrases that occur at least 100 times."""
    return get_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions or quotes, and locate the three base phrases."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["containment"]), lit(0.0)).alias("score"),
    )
