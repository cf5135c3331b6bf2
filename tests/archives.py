"""Builders for test input directories: hand-written rows, and a copy of the smallest dataset with edge cases added."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quorate import schemas
from quorate.schemas import TableSpec
from tests.comparison import connect

SPECS = {
    spec.name: spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)
}


def write_tables(folder, **rows_by_table):
    """Write the given input tables as Parquet. Rows are tuples in column order."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        spec = SPECS[name]
        records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema.toNullable()))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def write_archive(folder, **rows_by_table):
    """Write every input table, empty unless its rows are given."""
    return write_tables(folder, **dict.fromkeys(INPUT_TABLES, ()) | rows_by_table)


# These data quality issues are all synthetic: names with leading or trailing spaces, quotes, line breaks and
# non-BMP characters; tied timestamps; duplicate rows; and keys that are missing or have conflicting values.
EDGE_CASE_NAME_MACRO = r"""
    CREATE MACRO odd_name(name) AS CASE hash(name) % 14
        WHEN 0 THEN name || ' ' WHEN 1 THEN '𝒜' || name WHEN 2 THEN 'ｚ' || name WHEN 3 THEN ' "' || name || '\'
        WHEN 4 THEN name || chr(10) || '#' ELSE name END
"""
EDGE_CASE_TABLES = {
    "chambers": "FROM chambers WHERE chamber_id = 1",
    "name_aliases": """
        SELECT chamber_id, odd_name(spelling), odd_name(member) FROM name_aliases
        UNION ALL SELECT 2, 'link ' || n, 'link ' || (n + 1) FROM range(11) numbers (n)
        UNION ALL SELECT 2, 'loop ' || n, 'loop ' || (n + 1) % 3 FROM range(5) numbers (n)
        UNION ALL VALUES (2, 'link 11', 'link 11'), (9, '', 'nobody')
    """,
    "index_pages": """
        FROM index_pages
        UNION ALL SELECT * REPLACE (-page_id AS page_id, if(page_id % 3 = 0, NULL, html) AS html) FROM index_pages
    """,
    "sitting_docs": """
        FROM sitting_docs
        UNION ALL SELECT * REPLACE (doc_id + 1000000 AS doc_id, replace(text, 'A favor', 'En contra') AS text)
                  FROM sitting_docs WHERE hash(doc_id) % 2 = 0
        UNION ALL SELECT * REPLACE (doc_id + 2000000 AS doc_id, if(hash(doc_id) % 2 = 0, '', NULL) AS text)
                  FROM sitting_docs WHERE hash(doc_id) % 3 = 0
    """,
    "bill_responses": """
        FROM bill_responses
        UNION ALL SELECT * REPLACE (-response_id AS response_id, 3 - chamber_id AS chamber_id) FROM bill_responses
    """,
    "measure_pages": """
        FROM measure_pages
        UNION ALL SELECT -page_id, 100000, date_trunc('year', fetched_at), status, html
                  FROM measure_pages
    """,
    "ballot_files": """
        FROM ballot_files
        UNION ALL SELECT * REPLACE (-file_id AS file_id) FROM ballot_files
        UNION ALL SELECT file_id + 1000000 * n, chamber_id, start || file_name, written_at, content
                  FROM ballot_files,
                       (VALUES (1, '_'), (2, '.'), (3, '../'), (4, 'año 1+1=2 50%25 [a]*:{b}?#')) starts (n, start)
    """,
    "staged_ballots": """
        SELECT * REPLACE (odd_name(member) AS member) FROM staged_ballots
        UNION ALL SELECT * REPLACE (-line_id AS line_id, odd_name(member) AS member, '' AS vote, 'Recibido' AS outcome)
                  FROM staged_ballots WHERE line_id % 7 = 1
        UNION ALL SELECT * REPLACE (line_id + 1000000 AS line_id, -32769 + line_id % 2 AS roll_no)
                  FROM staged_ballots WHERE line_id % 101 = 0
    """,
    "roster": """
        SELECT * REPLACE (odd_name(member) AS member)
        FROM (FROM roster
              UNION ALL FROM roster WHERE hash(member) % 5 = 0
              UNION ALL SELECT * REPLACE ('MVC' AS party) FROM roster WHERE hash(member) % 11 = 1
              UNION ALL SELECT * REPLACE (district + 1 AS district) FROM roster WHERE hash(member) % 13 = 2
              UNION ALL SELECT * REPLACE ('' AS party) FROM roster WHERE hash(member) % 17 = 3
              UNION ALL VALUES (1, NULL, 'MVC', 0), (1, NULL, 'MVC', 0), (1, '', 'AZR', 1), (9, 'Sola', 'LARGO', 1))
    """,
    "measure_committees": """
        FROM measure_committees
        UNION ALL FROM measure_committees WHERE measure_id % 7 = 1
        UNION ALL SELECT * REPLACE (measure_no + 1 AS measure_no, 'Comisión de ' || committee AS committee)
                  FROM measure_committees WHERE measure_id % 5 = 0
        UNION ALL SELECT * REPLACE (NULL AS committee) FROM measure_committees WHERE measure_id % 9 = 2
    """,
    "ballots": """
        SELECT * REPLACE (odd_name(member) AS member) FROM ballots
        UNION ALL SELECT * REPLACE (-roll_no - 1 AS roll_no, 3 - chamber_id AS chamber_id, '' AS vote)
                  FROM ballots WHERE measure_id % 31 = 0
        UNION ALL VALUES (7, '2021-09-05', 3, 'Sola', 'Ausente', 9, '2021-09-05 00:30:00.000001'),
                         (7, '2021-09-05', 3, 'Sola ', 'Ausente', 9, '2021-09-04 23:59:59.5')
    """,
    "roll_results": """
        FROM roll_results
        UNION ALL SELECT DISTINCT ON (measure_id, vote_date, roll_no) * REPLACE ('Retirada' AS outcome)
                  FROM roll_results WHERE measure_id % 4 = 0
        UNION ALL VALUES (7, '2021-09-05', 3, 'Derrotada', 9, '2021-09-06 00:30:00.000001'),
                         (7, '2021-09-05', 3, 'Derrotada ', 9, '2021-09-06 00:30:00.000002')
    """,
    "tenures": """
        FROM tenures
        UNION ALL SELECT -1 - n, 9, 'link ' || n % 3, 0, DATE '2021-01-01' + n::INT, DATE '2021-01-02' + n::INT
                  FROM range(21) numbers (n)
    """,
}
INPUT_TABLES = {name: SPECS[name] for name in EDGE_CASE_TABLES}


def write_edge_case_archive(source_dir, folder):
    connection = connect(source_dir)
    connection.execute(EDGE_CASE_NAME_MACRO)
    for name, spec in INPUT_TABLES.items():
        table = pa.table(connection.sql(EDGE_CASE_TABLES[name])).rename_columns(
            spec.columns
        )
        pq.write_table(
            table.cast(to_arrow_schema(spec.schema.toNullable())),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
