"""Tests for parsing index pages, measure pages and bill lookups. Malformed inputs are synthetic."""

import random
from xml.etree.ElementTree import tostring

from quorate import schemas
from quorate.sources import markup
from quorate.sources.index_pages import index_entries, index_rows
from quorate.sources.markup import select_elements, parse_html, get_text
from quorate.sources.measure_pages import (
    get_latest_pages,
    parse_measure_pages,
    build_referral_history,
    explode_referrals,
)
from tests.comparison import collect_sorted
from tests.samples import (
    MAY_3,
    at,
    make_bill,
    make_event,
    make_index_page,
    make_index_row,
    make_measure_page,
    make_referral,
)


def index_pages(spark, *pages):
    rows = [
        (page_id, 1, "url", at(), status, html)
        for page_id, (status, html) in enumerate(pages, start=1)
    ]
    return spark.createDataFrame(rows, schemas.INDEX_PAGES.schema)


def make_responses_df(spark, *responses):
    rows = [
        (response_id, 1, at(), status, body)
        for response_id, (status, body) in enumerate(responses, start=1)
    ]
    return spark.createDataFrame(rows, schemas.BILL_RESPONSES.schema)


def test_parse_html_infers_omitted_tags():
    page = parse_html(
        "<td>stray</td><TABLE><tr><td>a<br>b<td><p>c<p>d</div><tr><td><table><td>e</table>f</table>"
    )
    cells = [
        [get_text(cell) for cell in row]
        for row in select_elements(page, "table", "tbody", "tr")
    ]
    assert cells == [["ab", "cd"], ["ef"], ["e"]]


def test_parse_html_ignores_rows_in_comments_and_scripts():
    page = parse_html(
        make_index_page(
            f"<!-- {make_index_row()} -->",
            f"<script>row = '{make_index_row()}'</script>",
        )
    )
    assert not list(select_elements(page, "table", "tbody", "tr"))


def test_index_entries(spark):
    link = "<A target=_blank HREF='/v?a=1&amp;b'><b>lunes, 3 de mayo de 2021</b></A>"
    row = f"<TR><TD>{link}<TD> 7&nbsp;<TD> 19 <TD>Sesi&oacute;n"
    pages = index_pages(
        spark,
        (200, make_index_page(row, make_index_row(number="s/n"))),
        (500, make_index_page(row)),
        (200, None),
    )
    chambers = spark.createDataFrame(
        [(1, "j", "s", "host.example", "u")], schemas.CHAMBERS.schema
    )
    assert collect_sorted(index_entries(pages, chambers)) == [
        (1, 1, 1, True, MAY_3, "https://host.example/v?a=1&b", 7, " 19 ", "Sesión"),
        (1, 2, 1, False, None, None, None, None, None),
    ]


def test_invalid_index_rows_report_rejection_reason(spark):
    reasons = {
        "<tr></tr>": "missing_cells",
        make_index_row().replace("<td>19</td>", ""): "missing_cells",
        make_index_row().replace("</a>", "</a><a href='/b'>Anejo</a>"): "link",
        make_index_row().replace("href", "name"): "link",
        make_index_row(label="3 de mayo de 2021 "): "sitting_date",
        make_index_row(number="1.5"): "index_no",
    }
    parsed = index_rows(index_pages(spark, (200, make_index_page(*reasons))))
    assert collect_sorted(parsed, "row_no", "reason") == list(
        enumerate(reasons.values(), start=1)
    )


def test_extracts_committees_after_first_marker(spark):
    expected = {
        make_measure_page(
            make_referral(" Salud&nbsp;", " ", "Arte", "Salud"), make_referral("Later")
        ): ["Salud", "Arte", "Salud"],
        make_measure_page(
            make_referral("Draft", row_class="Borrador"),
            make_referral("Luz", row_class="a DataGridItemSyle"),
        ): ["Luz"],
        make_measure_page(make_referral("Indented", marker=" Comisión(es):")): [],
        make_measure_page(
            make_event("<b>Comisi&oacute;n(es):</b> ya"),
            make_event('<i class="x smalltxt">Below</i>'),
        ): ["Below"],
        make_measure_page(
            make_event(
                "Comisión(es):", '<p><span class="smalltxt">Ver informe</span></p>'
            )
        ): [],
        make_measure_page(make_event("Comisión(es):")): None,
        "": [],
    }
    pages = [(number, number, at(), 200, html) for number, html in enumerate(expected)]
    parsed = parse_measure_pages(
        spark.createDataFrame(pages, schemas.MEASURE_PAGES.schema)
    )
    assert collect_sorted(parsed, "page_id", "committees") == list(
        enumerate(expected.values())
    )


def test_current_referrals_and_referral_history(spark):
    fetches = [
        (9, 1, at(1), 200, make_measure_page(make_referral("B", "A"))),
        (8, 1, at(2), 200, make_measure_page(make_event("Comisión(es):"))),
        (7, 1, at(3), 200, make_measure_page(make_referral("A", "B", "A"))),
        (5, 1, at(4), 200, make_measure_page()),
        (6, 1, at(4), 200, make_measure_page(make_referral("B", "A"))),
        (4, 1, at(5), 500, make_measure_page(make_referral("C"))),
    ]
    pages = spark.createDataFrame(fetches, schemas.MEASURE_PAGES.schema)
    assert collect_sorted(
        explode_referrals(get_latest_pages(parse_measure_pages(pages)))
    ) == [(1, 1, "B"), (1, 2, "A")]
    assert collect_sorted(build_referral_history(pages)) == [
        (1, 1, ["A", "B"], at(1), at(4)),
        (1, 2, [], at(4), at(4)),
        (1, 3, ["A", "B"], at(4), None),
    ]


def parse_with_standard_parser(html):
    parser = markup._PageParser()
    parser.feed(html)
    parser.close()
    return tostring(parser.root)


def test_parse_html_uses_fast_path_for_simple_markup(monkeypatch):
    page = '<!DOCTYPE html><title>T</title><script>a<b&amp;"</td>"</script><!-- <p> --><P ID="x">a&ntilde;o<br></p>'
    expected = parse_with_standard_parser(page)
    monkeypatch.setattr(markup._PageParser, "feed", None)
    assert tostring(parse_html(page)) == expected


def test_parse_html_matches_standard_parser_on_random_markup():
    tags = [
        "p",
        "A",
        "table",
        "tr",
        "td",
        "br",
        "div",
        "SCRIPT",
        "titles",
        *markup.RAW_TEXT_TAGS.split("|"),
    ]
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", '<{} id="1" ID="2">', "<{0}>x</{0}>")
    ]
    fragments += [
        "<",
        ">",
        "&",
        "&amp",
        "&lt;",
        "&#24",
        "1;",
        " ",
        "ñ\n",
        "-",
        '"',
        "<!--",
        "-->",
        "--!>",
        "</ script>",
    ]
    fragments += [
        "<!-- - -->",
        "<!doctype html>",
        "<br/>",
        '<a href="?a&amp;b">',
        "<a href=b>",
        '<a title="<p>">',
    ] * 2
    choices = random.Random(0).choices
    for page in ("".join(choices(fragments, k=n % 9)) for n in range(20_000)):
        assert tostring(parse_html(page)) == parse_with_standard_parser(page), page
