"""Tests for site template detection and main text extraction. All pages and reader comments are synthetic."""

import re
from collections import Counter

from pyspark.sql.functions import lit

from quorate.llm.page_outline import Outline
from quorate.llm.site_templates import extract_main_text, find_site_templates
from tests.comparison import connect, sort_rows, collect_sorted
from tests.llm.corpora import collect_with_extras, make_documents_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
BODY = "A body that is a good deal longer than anything around it."
SINGLE_PAGE_CASES = {
    "<p>a &amp; b&#233;&nbsp;&lt;i&gt;\n  c<br>d<P>un<b>closed</b> <i>tags": "a & bé <i> c d\nunclosed tags",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no</p> --><p title='a>b'>1 < 2": "1 < 2",
    "<div>before<p>within</p>after</div>": "before\nwithin\nafter",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b": "one\ntwo\na\nb",
    f"<header><h1>Site</h1></header><nav>Menu</nav><p>{BODY}</p><aside>More</aside><footer>Legal</footer>": BODY,
    f"<article><header><h1>Title</h1>By someone</header><p>{BODY}<span class='ad'>Buy</span></p>"
    f"<form>Sign up</form><div id=comments><article>{BODY * 3}</article></div></article><p>Other</p>": f"Title\n{BODY}",
    f"<form><div class='page has-sidebar'><h1>Title</h1>{BODY}<p hidden>x<p class=cookieNotice>y": f"Title\n{BODY}",
    f"<div><a href=/>Home</a> <a href=/a>About</a></div><div><h1>Title</h1><p>{BODY}</div><div>Nice!": f"Title\n{BODY}",
    "<article>It closed at <span class='share-price'>12 euros</span> today.</article>": "It closed at 12 euros today.",
    f"<article>{BODY}<section id=related-work>Others</section><p class=related-posts>More": f"{BODY}\nOthers",
    f"<article class='post comments-open'><h2>Title</h2>{BODY}</article><p class=comment-7>Nice": f"Title\n{BODY}",
    f"<header><h1>Site</h1></header><form><nav>Menu</nav><article><h2>Title</h2>{BODY}</article>": f"Title\n{BODY}",
    f"<article class='post sponsored'><h2>Title</h2>{BODY}</article><footer>Legal</footer>": f"Title\n{BODY}",
    f"<div><h1>Title</h1>{BODY}</div><div id=comments><article>{BODY * 3}</article></div>": f"Title\n{BODY}",
    "<div>" * 20_000 + "deep": "deep",
    "<p>long</p>" * 20_000: "\n".join(["long"] * 20_000),
    "<p>cut &#" + "9" * 5_000 + "; off <a href='x": "cut � off",
    "<nav>Only a menu</nav><script>never closed": "",
    "": "",
    None: "",
}


def collect_main_text(spark, rows):
    pages_df = make_documents_df(spark, rows, PAGES_SCHEMA).withColumn(
        "text", lit("replaced by the result")
    )
    return sort_rows(
        collect_with_extras(extract_main_text(pages_df), "page_id", "text")
    )


def test_removes_markup_and_boilerplate_from_single_pages(spark):
    rows = [
        (n, [None, "no address", f"http://site{n}.example/"][n % 3], html)
        for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    expected = list(enumerate(SINGLE_PAGE_CASES.values()))
    assert collect_main_text(spark, [*rows, rows[0], (None, None, "x")]) == sort_rows(
        [*expected, expected[0], (None, "x")]
    )


def test_removes_only_content_repeated_on_many_pages_of_same_host(
    spark, rng, no_broadcast
):
    def make_page(n, *paragraphs):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return f"<div data-n={n}><p>Welcome to our site</p></div>{body}<p>Tell your\n friends</p>"

    cases = []
    for n in range(12):
        content = [
            generate_text(rng, 20),
            *["A saying that some articles quote"] * (n < 5),
        ]
        html = make_page(n, *content) + "<div>An advert that takes turns</div>" * (
            n > 6
        )
        cases.append(
            (
                f"https://{'BIG' if n % 2 else 'big'}.example/{n}",
                html,
                "\n".join(content),
            )
        )
    cases += [cases[-1]] * 30
    for n in range(2):
        cases.append(
            (
                f"http://small.example/{n}",
                make_page(n, n),
                f"Welcome to our site\n{n}\nTell your friends",
            )
        )
    for n in range(6):
        edition = f"<article><h1>Title</h1><p>{BODY}</p><p>Edition {n}</p></article>"
        cases.append(
            (f"http://editions.example/{n}", edition, f"Title\n{BODY}\nEdition {n}")
        )
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    assert collect_main_text(spark, rows) == sort_rows(
        (n, text) for n, (_, _, text) in enumerate(cases)
    )


def test_removes_block_repeated_on_small_fraction_of_large_host(
    spark, rng, no_broadcast
):
    rows, expected = [], []
    for n in range(600):
        unique_text, rare_blocks = generate_text(rng, 20), ["On just four pages"] * (
            5 <= n < 9
        )
        blocks = "".join(
            f"<div>{block}</div>"
            for block in ["On five pages of one section"] * (n < 5) + rare_blocks
        )
        rows.append((n, f"https://big.example/{n}", f"<p>{unique_text}</p>{blocks}"))
        expected.append((n, "\n".join([unique_text, *rare_blocks])))
    assert collect_main_text(spark, rows) == sort_rows(expected)
    pages_df = make_documents_df(spark, rows, PAGES_SCHEMA)
    single_page_df = extract_main_text(
        pages_df.filter("page_id = 0"), find_site_templates(pages_df)
    )
    assert collect_sorted(single_page_df, "page_id", "text") == expected[:1]


def test_preserves_headings_list_items_and_cells_shared_by_all_articles(spark, rng):
    rows, expected = [], []
    for n in range(6):
        unique_texts = [generate_text(rng, 8) for _ in range(3)]
        recipe = f"<h1>{unique_texts[0]}</h1><p>Serves 4<h2>Ingredients</h2><ul><li>1 egg<li>{unique_texts[1]}</ul>"
        recipe += f"<table><tr><td>{unique_texts[2]}<td>No</table><div><p>Get our book<p>It is new</div>"
        rows.append((n, f"https://cook.example/{n}", f"<article>{recipe}</article>"))
        expected.append(
            (
                n,
                "\n".join(
                    [
                        unique_texts[0],
                        "Serves 4",
                        "Ingredients",
                        "1 egg",
                        *unique_texts[1:],
                        "No",
                    ]
                ),
            )
        )
    assert collect_main_text(spark, rows) == expected


def test_templates_match_brute_force_subtree_counts_per_host(spark, rng):
    blocks = [
        f"<ul><li>{generate_text(rng, 3)}<li>{generate_text(rng, 3)}</ul>"
        for _ in range(8)
    ]
    hosts = rng.choices(["a.example", "b.example", "c.example"], [12, 5, 1], k=60)
    pages = [
        generate_text(rng, 20)
        + "".join(block for n, block in enumerate(blocks) if rng.random() < n / 8)
        for _ in hosts
    ]
    counts = Counter(
        (host, d)
        for host, page in zip(hosts, pages)
        for d in {e.digest for e in Outline(page).elements}
    )
    expected = [
        (host, digest, 2 * n > hosts.count(host))
        for (host, digest), n in counts.items()
        if n >= 5
    ]
    rows = [
        (n, f"https://{host}/{n}", page)
        for n, (host, page) in enumerate(zip(hosts, pages))
    ]
    assert collect_sorted(
        find_site_templates(make_documents_df(spark, rows, PAGES_SCHEMA))
    ) == sort_rows(expected)


def test_template_detection_extracts_large_host_articles_without_semantic_markup(
    spark, data_root
):
    def strip_semantic_markup(html):
        return re.sub(
            "<(/?)(?:article|nav|footer|div)[^>]*>",
            r"<\1div>",
            html.replace("h1>", "p>"),
        )

    rows = connect(data_root / "sf0.1").sql("FROM pages").fetchall()
    ((host, _),) = Counter(url.split("/")[2] for _, url, _ in rows).most_common(1)
    rows = [row for row in rows if row[1].split("/")[2] == host]
    stripped_rows = [(*row, strip_semantic_markup(html)) for *row, html in rows]
    articles = dict(collect_main_text(spark, rows))
    extracted = dict(collect_main_text(spark, stripped_rows))
    empty_templates_df = spark.createDataFrame(
        [], "host string, subtree long, is_fixed boolean"
    )
    baseline = collect_sorted(
        extract_main_text(
            make_documents_df(spark, stripped_rows, PAGES_SCHEMA), empty_templates_df
        ),
        "page_id",
        "text",
    )
    assert all(article in extracted[page_id] for page_id, article in articles.items())
    # The remaining pages have an ad or a footer that is too rare to be detected as a template.
    assert (
        len(articles.items() & extracted.items()) > 2 / 3 * len(rows)
        and not articles.items() & baseline
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_main_text(spark, []) == []
