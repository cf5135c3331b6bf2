from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, explode, lit, regexp_replace, sequence, struct

from quorate.functions import dates, measures, ratios, text


def assert_cases(spark, column_fn, cases):
    """Assert that ``column_fn`` maps each input string in ``cases`` to its expected value."""
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def to_percent_half_up(fraction):
    return Decimal(int(fraction * 10_000 + Fraction(1, 2))) / 100


def test_clean_lines_trims_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        " a  b\r\n\n\xa0\tc\u3000\n": ["a  b", "c"],
        "": [],
        "\x1f": ["\x1f"],
        None: None,
    }
    assert_cases(spark, text.clean_lines, cases)


def test_non_space_pattern_is_complement_of_whitespace_characters(spark):
    all_chars = "".join(map(chr, range(0x3100)))
    assert_cases(
        spark,
        lambda value: regexp_replace(value, text.NON_SPACE, ""),
        {all_chars: text.WHITE_SPACE},
    )


def test_parses_only_valid_integers(spark):
    cases = {
        "007": 7,
        "-3": -3,
        "+3": 3,
        " 3": None,
        "3\n": None,
        "3.0": None,
        "٣": None,
        "2147483648": None,
        "": None,
    }
    assert_cases(spark, text.whole_number, cases)


def test_parses_spanish_dates(spark):
    cases = {
        "del 3 de mayo de 2021 y 4 de junio de 2022": date(2021, 5, 3),
        "29\xa0de\xa0febrero\tde 2024": date(2024, 2, 29),
        "29 de febrero de 2023": None,
        "3 de Mayo de 2021 y 4 de junio de 2022": None,
        "3 de setiembre de 2021": None,
        "3  de mayo de 2021": None,
        "0 de mayo de 2021": None,
        None: None,
    }
    month_cases = {
        f"1 de {name} de 2021": date(2021, month, 1)
        for month, name in enumerate(dates.MONTHS, start=1)
    }
    assert_cases(spark, dates.spanish_date, cases | month_cases)


def test_at_end_anchors_date_to_end_of_string(spark):
    cases = {
        "lunes, 3 de mayo de 2021": date(2021, 5, 3),
        "3 de mayo de 2021\n": None,
        "3 de mayo de 2021 (bis)": None,
    }
    assert_cases(spark, lambda value: dates.spanish_date(value, at_end=True), cases)


def test_seconds_since_rounds_down_and_ignores_daylight_saving(spark):
    times = [
        datetime(2021, 9, 4, 23, 59, 59, 999_999),
        datetime(2021, 9, 5, 0, 30),
        datetime(2021, 9, 6),
    ]
    df = spark.createDataFrame(
        [(date(2021, 9, 5), time) for time in times], "day date, time timestamp_ntz"
    )
    assert [
        row[0] for row in df.select(dates.seconds_since(df.day, df.time)).collect()
    ] == [-1, 1800, 86_400]


def test_parses_measure_type_and_number_from_heading(spark):
    valid_cases = {
        f"{heading} 0001": code for code, heading in measures.MEASURE_HEADINGS.items()
    }
    assert_cases(
        spark,
        measures.measure_type,
        valid_cases | {"p. del s. 0001": None, "Moción 0001": None},
    )
    assert_cases(
        spark,
        measures.measure_number,
        {"P. del S. 0042": 42, "Moción 12345": 1234, "P. del S. 42": None},
    )


def test_parses_measure_identifiers_and_url_ids(spark):
    cases = {
        " PC\xa0 0103 bis": ("PC", 103),
        "PS161": ("PS161", None),
        "PS 30A": ("PS", None),
        "PS -1": ("PS", None),
    }
    assert_cases(spark, lambda value: struct(*measures.split_identifier(value)), cases)
    assert_cases(
        spark,
        measures.id_from_url,
        {"a?rid=0012": 12, "a?rid=12&b": None, "a?rid=12\n": None, "9" * 20: None},
    )


def test_committee_label_strips_prefixes(spark):
    cases = {
        "Comisión de Salud y Comisión de Arte": "Salud y Arte",
        "Comisión Total": "Comisión Total",
        None: None,
    }
    assert_cases(spark, measures.committee_label, cases)


def test_percent_rounds_half_up_for_all_small_denominators(spark):
    fractions_df = (
        spark.range(1, 201)
        .select(explode(sequence(lit(0), "id")), "id")
        .toDF("part", "whole")
    )
    rounded = fractions_df.select(
        "*", ratios.percent(col("part"), col("whole"))
    ).collect()
    assert (23, 160, Decimal("14.38")) in rounded
    assert all(
        percent == to_percent_half_up(Fraction(part, whole))
        for part, whole, percent in rounded
    )


def test_mean_percent_of_repeating_decimals_rounds_half_up(spark):
    fractions = [(1, 3), (1, 3), (1, 3), (1, 8)]
    df = spark.createDataFrame(fractions, "part long, whole long")
    assert df.agg(ratios.mean_percent(df.part, df.whole)).first()[0] == Decimal("28.13")
