"""Extract the main text of web pages by detecting and removing site templates.

The first pass hashes every block element's subtree and counts the pages containing it per host. The second pass
removes recurring subtrees: fixed ones, which appear on most pages, and rotating widgets such as ads. Boilerplate
that frequency counts cannot detect, such as reader comments, is removed based on its markup.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from quorate.llm.frames import (
    Materializer,
    apply_in_chunks,
    null_to_empty,
    steps,
    with_struct_fields,
)
from quorate.llm.page_outline import HEADINGS, Element, Outline, compute_digest
from quorate.operators.skew import join_skewed
from quorate.session import materialize, unique_column_name

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)"
# Sentinel added to every page's subtrees, so the same aggregation also gives the total page count per host.
WHOLE_PAGE = 0
MIN_PAGES = 5
FIXED_PAGE_RATIO = 0.5
MENU_LINK_DENSITY = 0.7
# Subheadings, list items and table cells, which are only meaningful within their parent container.
DEPENDENT_TAGS = HEADINGS - {"h1"} | frozenset(
    "caption dd dt figcaption li tbody td th thead tr".split()
)
PROSE_TAGS = DEPENDENT_TAGS | frozenset("blockquote h1 p pre".split())


def _block_mask(page: Outline, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks contained in any of ``elements``."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


class _ElementTotals:
    """Prefix sums of per-block values. Call with an element to get the total over its blocks."""

    def __init__(self, block_values: Iterable[int]):
        self._before = [0, *accumulate(block_values)]
        self.total = self._before[-1]

    def __call__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _compute_text_sizes(page: Outline, mask: Iterable[bool]) -> _ElementTotals:
    return _ElementTotals(len(block) * keep for block, keep in zip(page.blocks, mask))


def _find_rotating_widgets(page: Outline, rotating: set[int]) -> list[Element]:
    """Return the page's rotating widgets.

    Articles quote each other, so paragraphs and elements containing the headline or most of the text are excluded.
    """
    if not (
        recurring := [
            e for e in page.elements if e.digest in rotating and e.tag not in PROSE_TAGS
        ]
    ):
        return []
    size = _ElementTotals(map(len, page.blocks))
    headlines = _ElementTotals(
        _block_mask(page, (e for e in page.elements if e.tag == "h1"))
    )
    longest_paragraph = max(
        page.elements, key=lambda e: (e.end - e.start == 1, size(e))
    )
    return [
        e
        for e in recurring
        if e.tag != longest_paragraph.tag
        and not headlines(e)
        and 2 * size(e) < size.total
    ]


def _content_mask(page: Outline) -> list[bool]:
    return _block_mask(
        page,
        (element for element in page.elements if element.role in ("article", "main")),
    )


def _find_template_subtrees(
    page: Outline, fixed: set[int], rotating: set[int]
) -> list[Element]:
    """Return the template subtrees to remove.

    An article with a fixed headline is preserved, since that means the site has many versions of it. Short content
    also repeats legitimately, such as "Ingredients" or "1 egg" in recipes. Subheadings, list items, table cells and
    all prose in an article or main region are therefore removed only when their whole container recurs.
    """
    recurring = [
        element for element in page.elements if element.digest in fixed
    ] + _find_rotating_widgets(page, rotating)
    in_content = _content_mask(page)
    candidates = [
        e
        for e in recurring
        if e.tag not in (PROSE_TAGS if in_content[e.start] else DEPENDENT_TAGS)
    ]
    headlines = _ElementTotals(
        _block_mask(page, (element for element in recurring if element.tag == "h1"))
    )
    if not headlines.total:
        return candidates
    protected = _ElementTotals(
        _block_mask(
            page, (e for e in page.elements if e.role == "article" and headlines(e))
        )
    )
    return [element for element in candidates if not protected(element)]


def _count_content_signals(page: Outline) -> _ElementTotals:
    """Count the content signals (headlines and main regions) in each element.

    Reader comments are often marked up as articles, so articles count only if every signal and article is inside
    boilerplate or a header.
    """
    signals = [
        element
        for element in page.elements
        if element.tag == "h1" or element.role == "main"
    ]
    articles = [
        element for element in page.elements if "article" in (element.tag, element.role)
    ]
    boilerplate = _ElementTotals(
        _block_mask(
            page, (e for e in page.elements if e.role in ("furniture", "header"))
        )
    )
    if all(
        boilerplate(element) == element.end - element.start
        for element in signals + articles
    ):
        signals += articles
    starts = {element.start for element in signals}
    return _ElementTotals(block in starts for block in range(len(page.blocks)))


def _remove_boilerplate(page: Outline, mask: list[bool]) -> list[bool]:
    """Mask out elements marked as boilerplate or headers, keeping the headings in an article's own header.

    An element with both a content signal and most of the text is treated as a mislabelled wrapper and kept.
    """
    size = _compute_text_sizes(page, mask)
    signals = _count_content_signals(page)
    in_content = _content_mask(page)
    in_heading = _block_mask(page, (e for e in page.elements if e.tag in HEADINGS))
    candidates = [
        e
        for e in page.elements
        if e.role and not (signals(e) and 2 * size(e) > size.total)
    ]
    in_boilerplate = _block_mask(page, (e for e in candidates if e.role == "furniture"))
    in_header = _block_mask(page, (e for e in candidates if e.role == "header"))
    return [
        keep and not boilerplate and (not header or content and heading)
        for keep, boilerplate, header, content, heading in zip(
            mask, in_boilerplate, in_header, in_content, in_heading
        )
    ]


def _select_main_region(page: Outline, mask: list[bool]) -> list[bool]:
    """Restrict the mask to article or main regions, falling back to the headline's container without menus."""
    size = _compute_text_sizes(page, mask)
    in_headline = _block_mask(
        page, (element for element in page.elements if element.tag == "h1")
    )
    headlines = _ElementTotals(
        keep and is_headline for keep, is_headline in zip(mask, in_headline)
    )
    for role in ("article", "main"):
        matches = [e for e in page.elements if e.role == role and size(e)]
        if region := [e for e in matches if headlines(e)] or (
            3 * sum(map(size, matches)) >= size.total and matches
        ):
            return [
                keep and inside for keep, inside in zip(mask, _block_mask(page, region))
            ]
    mask = [
        keep and (is_headline or link_size < MENU_LINK_DENSITY * len(block))
        for keep, is_headline, link_size, block in zip(
            mask, in_headline, page.link_sizes, page.blocks
        )
    ]
    body_size = _compute_text_sizes(
        page, (keep and not is_headline for keep, is_headline in zip(mask, in_headline))
    )
    container = next(
        (
            e
            for e in page.elements
            if headlines(e) and 2 * body_size(e) > body_size.total
        ),
        None,
    )
    return [
        keep and (container is None or container.start <= i < container.end)
        for i, keep in enumerate(mask)
    ]


def _extract_main_blocks(page: Outline, template_elements: list[Element]) -> list[str]:
    mask = [not inside for inside in _block_mask(page, template_elements)]
    return list(
        compress(
            page.blocks, _select_main_region(page, _remove_boilerplate(page, mask))
        )
    )


def _fingerprint_pages(pages: pa.Array) -> pa.Array:
    """Return each page's subtree hashes and a hash of its estimated main content, used to deduplicate pages."""
    outlines = map(Outline, pages.to_pylist())
    rows = [
        (
            compute_digest(_extract_main_blocks(page, [])),
            [WHOLE_PAGE, *{e.digest for e in page.elements}],
        )
        for page in outlines
    ]
    return pa.array(
        rows, pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
    )


def _extract_text_batch(
    pages: pa.Array, fixed: pa.Array, rotating: pa.Array
) -> pa.Array:
    rows = []
    for page, *template_hashes in zip(map(Outline, pages.to_pylist()), fixed, rotating):
        hash_sets = (
            set(hashes.values.to_numpy().tolist() if hashes.is_valid else ())
            for hashes in template_hashes
        )
        template_elements = _find_template_subtrees(page, *hash_sets)
        rows.append(
            (
                "\n".join(_extract_main_blocks(page, template_elements)),
                len(template_elements),
            )
        )
    return pa.array(
        rows, pa.struct({"text": pa.string(), "n_template_parts": pa.int64()})
    )


def _host(url: str) -> Column:
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))


def _extract_subtrees(
    pages: DataFrame, url: str, html: str, persist: Materializer
) -> DataFrame:
    """Return one ``(host, page, content, subtree)`` row per page and subtree, where ``page`` is the HTML hash."""
    html_df = pages.select(
        _host(url).alias("host"), xxhash64(html).alias("page"), col(html).alias("html")
    ).dropna()
    hashed_df = with_struct_fields(
        html_df,
        apply_in_chunks(
            _fingerprint_pages, "content long, subtrees array<long>", col("html")
        ),
    )
    distinct_df = persist(hashed_df.drop("html").distinct())
    return distinct_df.select(
        "host", "page", "content", explode("subtrees").alias("subtree")
    )


def _find_recurring_subtrees(
    subtrees: DataFrame, min_pages: int, fixed_ratio: float, persist: Materializer
) -> DataFrame:
    counts = persist(
        subtrees.groupBy("host", "subtree")
        .agg(count_distinct("content").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    is_total = col("subtree") == WHOLE_PAGE
    totals = counts.filter(is_total).select("host", col("n_pages").alias("all_pages"))
    return join_skewed(
        counts.filter(~is_total), totals, ["host"], spread_by=["subtree"]
    ).select(
        "host",
        "subtree",
        (col("n_pages") / col("all_pages") > fixed_ratio).alias("is_fixed"),
    )


def find_site_templates(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    min_pages: int = MIN_PAGES,
    fixed_ratio: float = FIXED_PAGE_RATIO,
) -> DataFrame:
    """Return ``(host, subtree, is_fixed)`` for each subtree hash found on at least ``min_pages`` of a host's pages.

    A subtree is fixed if it appears on more than ``fixed_ratio`` of the host's pages. Otherwise it is rotating, with
    no minimum ratio. Pages are deduplicated by content, so a duplicated article is not classified as a template.
    """
    if not 0 < fixed_ratio < 1:
        raise ValueError("The share must lie between 0 and 1.")
    with steps(pages.sparkSession) as persist:
        templates = _find_recurring_subtrees(
            _extract_subtrees(pages, url, html, persist),
            min_pages,
            fixed_ratio,
            persist,
        )
        return materialize(templates, "site-templates")


def _group_templates_by_page(subtrees: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's template hashes as ``(host, page, fixed, rotating)``.

    Each row lists only that page's subtrees, so row size does not grow with the size of the host.
    """
    is_fixed = col("is_fixed")
    subtree = col("subtree")
    lookup = templates.select("host", "subtree", "is_fixed")
    return (
        join_skewed(subtrees, lookup, ["host", "subtree"], spread_by=["page"])
        .groupBy("host", "page")
        .agg(
            collect_set(when(is_fixed, subtree)).alias("fixed"),
            collect_set(when(~is_fixed, subtree)).alias("rotating"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template_parts``, the number of template subtrees removed.

    ``templates`` is the output of ``find_site_templates`` and is computed from ``pages`` if omitted. Character
    references are decoded, whitespace is collapsed within blocks, and blocks are joined by newlines in page order.
    Null or empty HTML gives an empty string. No template is applied if the URL is null or has no host.
    """
    with steps(pages.sparkSession) as persist:
        subtrees = _extract_subtrees(pages, url, html, persist)
        if templates is None:
            templates = persist(
                _find_recurring_subtrees(subtrees, MIN_PAGES, FIXED_PAGE_RATIO, persist)
            )
        page_templates = materialize(
            _group_templates_by_page(subtrees, templates), "page-templates"
        )
    host, page, fixed, rotating = temp_columns = [
        unique_column_name(name, pages) for name in page_templates.columns
    ]
    keyed_df = pages.withColumns({host: _host(url), page: xxhash64(html)})
    joined_df = join_skewed(
        keyed_df,
        page_templates.toDF(*temp_columns),
        [host, page],
        "left",
        spread_by=[url],
    )
    extracted = apply_in_chunks(
        _extract_text_batch,
        "text string, n_template_parts long",
        null_to_empty(html),
        col(fixed),
        col(rotating),
    )
    return with_struct_fields(joined_df, extracted).drop(*temp_columns)
