"""Schemas, keys and column constraints for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT, BYTES = StringType(), BinaryType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()
INSTANT = TimestampType()

PERSON = ["chamber_id", "member"]
SITTING = ["chamber_id", "sitting_date"]
ROLL_CALL = ["chamber_id", "measure_id", "vote_date", "roll_no"]
# The natural key that identifies a measure on a vote sheet.
NUMBERED = ["chamber_id", "measure_type", "measure_no"]


def columns(*, nullable: tuple[str, ...] = (), **types: DataType) -> StructType:
    """Build a schema whose columns are NOT NULL unless listed in ``nullable``."""
    return StructType(
        [
            StructField(name, data_type, name in nullable)
            for name, data_type in types.items()
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, optional unique key, and column length limits in code points."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# One ballot as printed on a vote sheet, with the sheet's header fields.
LINE_TYPES = {
    "member": TEXT,
    "vote": TEXT,
    "measure_type": TEXT,
    "measure_no": INT,
    "roll_no": INT,
    "vote_date": DATE,
    "outcome": TEXT,
}
LINE = list(LINE_TYPES)

CHAMBERS = TableSpec(
    "chambers",
    columns(
        chamber_id=BIGINT,
        jurisdiction=TEXT,
        session_name=TEXT,
        host=TEXT,
        measure_page_url=TEXT,
    ),
)
NAME_ALIASES = TableSpec(
    "name_aliases",
    columns(chamber_id=BIGINT, spelling=TEXT, member=TEXT),
    key=("chamber_id", "spelling"),
)
INDEX_PAGES = TableSpec(
    "index_pages",
    columns(
        page_id=BIGINT,
        chamber_id=BIGINT,
        url=TEXT,
        fetched_at=TIME,
        status=INT,
        html=TEXT,
        nullable=("status", "html"),
    ),
    key=("page_id",),
)
SITTING_DOCS = TableSpec(
    "sitting_docs",
    columns(
        doc_id=BIGINT,
        chamber_id=BIGINT,
        sitting_date=DATE,
        fetched_at=TIME,
        text=TEXT,
        pdf=BYTES,
        nullable=("text", "pdf"),
    ),
    key=("doc_id",),
)
BILL_RESPONSES = TableSpec(
    "bill_responses",
    columns(
        response_id=BIGINT,
        chamber_id=BIGINT,
        fetched_at=TIME,
        status=INT,
        body=TEXT,
        nullable=("status", "body"),
    ),
    key=("response_id",),
)
MEASURE_PAGES = TableSpec(
    "measure_pages",
    columns(
        page_id=BIGINT,
        measure_id=BIGINT,
        fetched_at=TIME,
        status=INT,
        html=TEXT,
        nullable=("status", "html"),
    ),
    key=("page_id",),
)
BALLOT_FILES = TableSpec(
    "ballot_files",
    columns(
        file_id=BIGINT, chamber_id=BIGINT, file_name=TEXT, written_at=TIME, content=TEXT
    ),
    key=("file_id",),
)
STAGED_BALLOTS = TableSpec(
    "staged_ballots",
    columns(
        line_id=BIGINT,
        chamber_id=BIGINT,
        **LINE_TYPES,
        received_at=TIME,
        nullable=tuple(LINE),
    ),
    key=("line_id",),
)

ROSTER = TableSpec(
    "roster",
    columns(
        chamber_id=BIGINT,
        member=TEXT,
        party=TEXT,
        district=SMALLINT,
        nullable=("member",),
    ),
    max_lengths={"party": 3},
)
MEASURES = TableSpec(
    "measure_committees",
    columns(
        measure_id=BIGINT,
        term=SMALLINT,
        measure_type=TEXT,
        measure_no=SMALLINT,
        committee=TEXT,
        nullable=("committee",),
    ),
    max_lengths={"measure_type": 3},
)
BALLOTS = TableSpec(
    "ballots",
    columns(
        measure_id=BIGINT,
        vote_date=DATE,
        roll_no=SMALLINT,
        member=TEXT,
        vote=TEXT,
        chamber_id=BIGINT,
        loaded_at=TIME,
    ),
    key=("measure_id", "vote_date", "roll_no", "member"),
)
RESULTS = TableSpec(
    "roll_results",
    columns(
        measure_id=BIGINT,
        vote_date=DATE,
        roll_no=SMALLINT,
        outcome=TEXT,
        chamber_id=BIGINT,
        loaded_at=TIME,
    ),
    key=("measure_id", "vote_date", "roll_no", "outcome"),
)
STORED_TABLES = (ROSTER, MEASURES, BALLOTS, RESULTS)
BALLOT_KEY = list(BALLOTS.key)
RESULT_KEY = list(RESULTS.key)
# Both keys omit chamber_id because each measure id belongs to a single chamber.
STORED_ROLL_CALL = ["measure_id", "vote_date", "roll_no"]

TENURES = TableSpec(
    "tenures",
    columns(
        tenure_id=BIGINT,
        chamber_id=BIGINT,
        member=TEXT,
        district=SMALLINT,
        start_date=DATE,
        end_date=DATE,
        nullable=("member", "end_date"),
    ),
    key=("tenure_id",),
)

# The denormalized view over the four stored tables.
VOTES_SCHEMA = columns(
    chamber_id=BIGINT,
    measure_id=BIGINT,
    vote_date=DATE,
    roll_no=SMALLINT,
    member=TEXT,
    vote=TEXT,
    party=TEXT,
    district=SMALLINT,
    measure_type=TEXT,
    measure_no=SMALLINT,
    committees=ArrayType(TEXT),
    outcome=TEXT,
)
VOTES_VIEW = TableSpec("votes_view", VOTES_SCHEMA)

NAME_CORRECTIONS = TableSpec(
    "name_corrections",
    columns(chamber_id=BIGINT, member=TEXT, corrected_member=TEXT),
    key=("chamber_id", "member"),
)

# State persisted from a store's most recent CSV load.
FILE_TYPES = {
    "chamber_id": BIGINT,
    "file_name": TEXT,
    "n_bytes": BIGINT,
    "written_at": INSTANT,
}
LOADED_FILES = TableSpec("loaded_files", columns(**FILE_TYPES), key=tuple(FILE_TYPES))
LOADED_RECORDS = TableSpec(
    "loaded_records",
    columns(
        **FILE_TYPES,
        **LINE_TYPES,
        record=TEXT,
        reason=TEXT,
        nullable=(*LINE, "record", "reason"),
    ),
)
LOADED_REFERRALS = TableSpec(
    "loaded_referrals",
    columns(
        measure_id=BIGINT,
        chamber_id=BIGINT,
        measure_type=TEXT,
        measure_no=INT,
        committees=ArrayType(TEXT),
    ),
)
LOADED_CORRECTIONS = TableSpec("loaded_corrections", NAME_CORRECTIONS.schema)

# A store's cached parse results for each archived fetch. A fetch with no results has one row with a null measure.
SOURCE_TYPES = {
    "chamber_id": BIGINT,
    "measure_type": TEXT,
    "measure_no": INT,
    "measure_id": BIGINT,
}
PARSED_RESPONSES = TableSpec(
    "parsed_responses",
    columns(
        response_id=BIGINT,
        fetched_at=TIME,
        digest=BIGINT,
        **SOURCE_TYPES,
        nullable=tuple(SOURCE_TYPES),
    ),
)
REFERRAL_TYPES = {"measure_id": BIGINT, "committees": ArrayType(TEXT)}
PARSED_PAGES = TableSpec(
    "parsed_pages",
    columns(
        page_id=BIGINT,
        fetched_at=TIME,
        digest=BIGINT,
        **REFERRAL_TYPES,
        nullable=tuple(REFERRAL_TYPES),
    ),
)

# Constraints that a parsed line must satisfy to be loaded into the stored tables.
STORABLE_LINE = TableSpec(
    "storable_line",
    columns(**{**LINE_TYPES, "measure_no": SMALLINT, "roll_no": SMALLINT}),
    max_lengths=MEASURES.max_lengths,
)
