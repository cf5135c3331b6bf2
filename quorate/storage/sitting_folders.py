"""Parsed ballots stored as CSV, partitioned by chamber and sitting date."""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    regexp_extract,
    size,
    url_decode,
    url_encode,
    when,
)

from quorate import filesystem
from quorate.operators.skew import join_sized, estimate_partition_count
from quorate.schemas import BIGINT, DATE, LINE, LINE_TYPES, SITTING, columns
from quorate.session import empty_df
from quorate.sources.sheets import sheet_ballots
from quorate.storage.batches import filter_to_batch_dates
from quorate.storage.csv_files import (
    LINE_END,
    csv_line,
    csv_parser,
    csv_reader,
    csv_writer,
)
from quorate.storage.small_files import (
    truncate_stale_files,
    limit_listing_parallelism,
    list_nested_folders,
    list_files,
    read_files,
    write_files,
)

FILE_COLUMNS = ["doc_id", *LINE]
FILE_SCHEMA = columns(doc_id=BIGINT, **LINE_TYPES)
SCHEMA = columns(doc_id=BIGINT, **LINE_TYPES, chamber_id=BIGINT, sitting_date=DATE)
# Split very large sittings across multiple tasks and files.
PAGES_PER_FILE = 2_000
FILE_NAME = "part-%05d.csv"
HEADER = ",".join(FILE_COLUMNS) + LINE_END
# By default the parser clears a buffer of a million characters for every file.
READ_BUFFER = 16_384
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _folder() -> Column:
    """Build a sitting's Hive-style partition path, as Spark's readers expect it."""
    values = (coalesce(col(name).cast("string"), lit(NULL_FOLDER)) for name in SITTING)
    return concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), url_encode(value))
            for name, value in zip(SITTING, values)
        ),
    )


def _get_sitting_folders(sittings_df: DataFrame) -> RDD[str]:
    folders_df = sittings_df.select(_folder().alias("folder")).repartition(
        estimate_partition_count(sittings_df), "folder"
    )
    return folders_df.distinct().rdd.keys()


def _parse_sitting_path() -> dict[str, Column]:
    """Parse the chamber and sitting date from the ``path`` column; the inverse of ``_folder``."""
    raw_values = {
        name: url_decode(regexp_extract("path", f"{name}=([^/]*)/", 1))
        for name in SITTING
    }
    return {
        name: when(value != NULL_FOLDER, value).cast(SCHEMA[name].dataType)
        for name, value in raw_values.items()
    }


class SittingFolders:
    """Reads and writes ballots in ``<output>/sittings/chamber_id=.../sitting_date=.../*.csv``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/sittings"

    def replace(self, sittings_df: DataFrame, sheets_df: DataFrame) -> None:
        """Overwrite the given sittings with the ballots from the parsed sheets, leaving other sittings untouched."""
        had_content = filesystem.has_children(self.spark, self.path)
        valid_df = sheets_df.filter(col("reason").isNull() & (size("ballots") > 0))
        file_index = floor(col("page_no") / PAGES_PER_FILE)
        # Shuffle and sort before exploding, so the header fields are not repeated per ballot until the write.
        sorted_df = valid_df.repartition(
            estimate_partition_count(valid_df), *SITTING, file_index
        ).sortWithinPartitions(*SITTING, "page_no")
        if root := filesystem.mounted_path(self.spark, self.path):
            file_name = format_string(FILE_NAME, file_index)
            lines_df = sheet_ballots(
                sorted_df.withColumn("path", concat_ws("/", _folder(), file_name))
            )
            write_files(
                lines_df.withColumn("text", csv_line(FILE_COLUMNS)), root, HEADER
            )
            if had_content:
                file_names_df = valid_df.select(
                    *SITTING, file_name.alias("name")
                ).union(sittings_df.select(*SITTING, lit(None)))
                by_sitting = file_names_df.repartition(
                    estimate_partition_count(valid_df), *SITTING
                ).groupBy(*SITTING)
                current_files_df = by_sitting.agg(
                    collect_set("name").alias("kept")
                ).withColumn("folder", _folder())
                truncate_stale_files(current_files_df, root, HEADER, FILE_NAME % 0)
            filesystem.touch(self.spark, f"{self.path}/_SUCCESS")
            return
        ballots_df = sheet_ballots(sorted_df).select(*SITTING, *FILE_COLUMNS)
        if not had_content:
            self._write(ballots_df, "append")
            return
        self._write(ballots_df, "overwrite")
        # Dynamic overwrite only replaces partitions that have rows, so write the header as a row for empty sittings.
        empty_sittings_df = join_sized(
            sittings_df.select(*SITTING),
            valid_df.select(*SITTING).distinct(),
            SITTING,
            "left_anti",
        )
        self._write(
            empty_sittings_df.withColumns({name: lit(name) for name in FILE_COLUMNS}),
            "overwrite",
            header=False,
        )

    def _write(self, df: DataFrame, mode: str, *, header: bool = True) -> None:
        writer = csv_writer(df).options(header=header, partitionOverwriteMode="dynamic")
        writer.options(**filesystem.NO_CHECKSUM_FILES).partitionBy(*SITTING).mode(
            mode
        ).save(self.path)

    def read(self, sittings_df: DataFrame | None = None) -> DataFrame:
        """Read all ballots, or only those of the given sittings. On a mounted disk, other folders are not listed."""
        if not filesystem.exists(self.spark, self.path):
            return empty_df(self.spark, SCHEMA).select(*SITTING, *FILE_COLUMNS)
        if root := filesystem.mounted_path(self.spark, self.path):
            folders_rdd = (
                list_nested_folders(self.spark, root)
                if sittings_df is None
                else _get_sitting_folders(sittings_df)
            )
            files_df = list_files(self.spark, folders_rdd, root).withColumns(
                _parse_sitting_path()
            )
            return read_files(files_df, root, csv_parser(FILE_SCHEMA), FILE_SCHEMA)
        with limit_listing_parallelism(self.spark):
            df = (
                csv_reader(self.spark, SCHEMA)
                .option("inputBufferSize", READ_BUFFER)
                .load(self.path)
            )
        # Spark estimates the cost of opening a file in megabytes, and would start a task for every few sittings.
        df = df.select(*SITTING, *FILE_COLUMNS).coalesce(estimate_partition_count(df))
        if sittings_df is None:
            return df
        return join_sized(
            filter_to_batch_dates(df, sittings_df, "sitting_date"),
            sittings_df.select(*SITTING),
            SITTING,
            "left_semi",
        )
