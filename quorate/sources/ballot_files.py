"""Read and parse the ballot files at ``<root>/<chamber id>/<sitting>.csv``, which come from many producers.

Spark's CSV source maps columns by position and silently repairs malformed quotes. These files vary in
column order and are sometimes truncated, so each is read as text and validated line by line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    spark_partition_id,
    split,
    transform,
    url_decode,
    when,
)

from quorate import filesystem
from quorate.functions.dates import iso_date
from quorate.functions.text import first_matching_label, whole_number
from quorate.operators.skew import (
    join_sized,
    repartition_if_small,
    estimate_partition_count,
)
from quorate.storage.small_files import limit_listing_parallelism, write_files

# Maps each column to its CSV header name.
HEADER_NAMES = {
    "member": "votante",
    "vote": "voto",
    "measure_type": "tipo",
    "measure_no": "número",
    "roll_no": "votación",
    "vote_date": "fecha",
    "outcome": "resultado",
}
CONVERSIONS = {
    "measure_no": whole_number,
    "roll_no": whole_number,
    "vote_date": iso_date,
}

FILE_KEY = ("chamber_id", "file_name")
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
RESTORED_PATH_TEMPLATE = "chamber_id=%s/file_id=%s/part-%05d.txt"
CHAMBER_FILE_PATTERN = r"/(-?[0-9]+)/([^/]+)\z"


def is_ballot_file(file_name: Column) -> Column:
    return file_name.endswith(".csv") & ~file_name.contains("/")


def restore_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write archived CSV files to per-chamber directories and read them back with the ``read_ballot_files`` schema.

    Files are written by id and joined back to their names, since a name may not be valid on the file system.
    """
    spark = files.sparkSession
    files = files.filter(is_ballot_file(col("file_name")))
    contents = repartition_if_small(
        files.select("chamber_id", "file_id", "content"), ["chamber_id"]
    )
    if root := filesystem.mounted_path(spark, output_dir):
        path = format_string(
            RESTORED_PATH_TEMPLATE, "chamber_id", "file_id", spark_partition_id()
        ).alias("path")
        write_files(
            contents.select(path, concat("content", lit("\n")).alias("text")), root
        )
        filesystem.touch(spark, f"{output_dir}/_SUCCESS")
    else:
        contents.write.options(**filesystem.NO_CHECKSUM_FILES).partitionBy(
            "chamber_id", "file_id"
        ).text(output_dir)
    with limit_listing_parallelism(spark):
        restored = spark.read.schema("value string").text(
            output_dir, wholetext=True, recursiveFileLookup=True
        )
    file_id = regexp_extract(
        "_metadata.file_path", r"/file_id=(-?[0-9]+)/[^/]+\z", 1
    ).cast("bigint")
    with_file_id = restored.withColumn("file_id", file_id).coalesce(
        estimate_partition_count(restored)
    )
    with_metadata = join_sized(with_file_id, files.drop("content"), ["file_id"])
    # Strip the trailing newline that the writer appended to each file.
    content = left("value", length("value") - 1).alias("content")
    n_bytes = (octet_length("value") - 1).cast("bigint").alias("n_bytes")
    return with_metadata.select(
        *FILE_KEY, n_bytes, col("written_at").cast("timestamp"), content
    )


def read_ballot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files directly under each chamber's directory. Files are opened only if ``content`` is used.

    The other columns are ``chamber_id``, ``file_name``, ``n_bytes`` and ``written_at``.
    """
    files = spark.read.format("binaryFile").load(
        root, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    expected_depth = (
        len(
            [
                part
                for part in filesystem.get_qualified_uri(spark, root).split("/")
                if part
            ]
        )
        + 2
    )
    # The path is a URI, so the file name must be percent-decoded.
    file_name = _percent_decode(regexp_extract(path, CHAMBER_FILE_PATTERN, 2))
    return (
        files.filter(size(array_remove(split(path, "/"), "")) == expected_depth)
        .select(
            regexp_extract(path, CHAMBER_FILE_PATTERN, 1)
            .try_cast("bigint")
            .alias("chamber_id"),
            file_name.alias("file_name"),
            col("length").alias("n_bytes"),
            col("modificationTime").alias("written_at"),
            col("content").cast("string"),
        )
        .filter(is_ballot_file(col("file_name")))
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(
        replace(regexp_replace(text, "%(?![0-9A-F]{2})", "%25"), lit("+"), lit("%2B"))
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null unless it is well formed and has seven fields."""
    is_well_formed = line.rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(HEADER_NAMES) - 1}}}\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_ballot_files(
    files: DataFrame, metadata_cols: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Parse each CSV record into a typed row with its file's ``metadata_cols``, matching fields by header name.

    Only invalid records have a ``reason`` and retain their raw ``record`` text.
    """
    lines = array_remove(
        split(regexp_replace("content", r"\A\uFEFF", ""), r"\r?\n"), ""
    )
    header = transform(_fields(get("lines", 0)), _unquote_field)
    column_indices = array(
        *(
            array_position("header", name).cast("int") - 1
            for name in HEADER_NAMES.values()
        )
    )
    records = (
        files.withColumn("lines", lines)
        .withColumn("header", header)
        .withColumn("places", column_indices)
        .select(
            *metadata_cols,
            "places",
            explode(F.slice("lines", 2, size("lines"))).alias("record"),
        )
        .withColumn("fields", _fields(col("record")))
        .withColumns(
            {
                f"raw_{name}": _unquote_field(get("fields", get("places", index)))
                for index, name in enumerate(HEADER_NAMES)
            }
        )
    )
    typed_records = records.withColumns(
        {
            name: CONVERSIONS.get(name, lambda text: text)(col(f"raw_{name}"))
            for name in HEADER_NAMES
        }
    )
    error_conditions = {
        "header": coalesce(array_min("places"), lit(-1)) < 0,
        "fields": col("fields").isNull(),
        **{
            name: col(f"raw_{name}").isNotNull() & col(name).isNull()
            for name in CONVERSIONS
        },
    }
    return typed_records.withColumn(
        "reason", first_matching_label(error_conditions)
    ).select(
        *metadata_cols,
        *HEADER_NAMES,
        when(col("reason").isNotNull(), col("record")).alias("record"),
        "reason",
    )
