"""Main-text extraction from HTML by site template removal.

Content repeated across a host's pages is treated as its template, regardless of markup. The first
pass hashes every element's subtree and counts the hashes per host. The second pass removes the
recurring subtrees, then uses markup hints, where present, to remove boilerplate that frequency
counts miss: per-page ads, user comments and the templates of hosts with few pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    explode,
    lower,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from panelcast.llm.columns import map_texts, unique_column_name, text_of
from panelcast.llm.markup import HEADING_TAGS, Element, Page
from panelcast.llm.page_roles import PageRoles
from panelcast.operators.joins import join_large
from panelcast.sources.files import Scratch, materialize

# Captures the host of a URL. The scheme, user info and port are optional.
HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

PROSE_TAGS = HEADING_TAGS | {"p"}
OUTLINE_TYPE = pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64()))])
EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("n_template_blocks", pa.int64())])


@dataclass(frozen=True)
class SiteTemplates:
    """Extracts the main text of HTML pages.

    A subtree is part of the template if it appears on at least ``min_pages`` of its host's pages
    and on at least ``min_share`` of them. Individual paragraphs, headings and elements marked as
    article content must also reach ``min_share_of_prose``, because articles can quote each other.
    That threshold also applies when template removal would leave a page empty. Pages with the same
    main text are counted once.
    """

    min_pages: int = 4
    min_share: float = 0.01
    min_share_of_prose: float = 0.7

    def extract(
        self, pages: DataFrame, url: str = "url", html: str = "html"
    ) -> DataFrame:
        """Add each page's main ``text`` and ``n_template_blocks`` (template blocks removed).

        Blocks are trimmed, whitespace-normalized and joined with newlines. Null or empty HTML
        yields an empty string. A page without a host has no template. Pages are parsed twice
        instead of persisted, and are shuffled only if the templates are too large to broadcast, in
        which case skewed hosts are salted.
        """
        host = unique_column_name(pages, "host")
        template = unique_column_name(pages, "template")
        with Scratch() as scratch:
            templates = scratch.keep(self.learn(pages, url, html)).toDF(host, template)
        keyed_pages = pages.select(
            struct("*").alias("page"), _extract_host(url).alias(host)
        )
        joined = join_large(keyed_pages, templates, [host], "left").select(
            "page.*", template
        )
        extracted = map_texts(
            pages.sparkSession,
            _extract_batch,
            EXTRACTION_TYPE,
            text_of(html),
            *(
                coalesce(F.col(template)[field], array())
                for field in ("common", "pervasive")
            ),
        )
        return joined.withColumns(
            {name: extracted[name] for name in EXTRACTION_TYPE.names}
        ).drop(template)

    def learn(
        self, pages: DataFrame, url: str = "url", html: str = "html"
    ) -> DataFrame:
        """Return each ``host`` with a ``template`` of ``common`` and ``pervasive`` subtree hashes.

        Regardless of host size, each list is bounded by the host's mean number of subtrees per
        page divided by ``min_share``.
        """
        outline = map_texts(
            pages.sparkSession, _outline_batch, OUTLINE_TYPE, text_of(html)
        )
        outlines = pages.where(_extract_host(url) != "").select(
            _extract_host(url).alias("host"),
            *(outline[name].alias(name) for name in OUTLINE_TYPE.names),
        )
        unique_pages = materialize(
            outlines.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
        )
        recurring = (
            unique_pages.select("host", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(count("*").alias("pages"))
            .where(F.col("pages") >= self.min_pages)
        )
        page_counts = materialize(
            unique_pages.groupBy("host").agg(count("*").alias("all_pages"))
        )
        page_fraction = F.col("pages") / F.col("all_pages")
        pervasive = when(page_fraction >= self.min_share_of_prose, F.col("subtree"))
        template_struct = struct(
            collect_list("subtree").alias("common"),
            collect_list(pervasive).alias("pervasive"),
        )
        common = join_large(recurring, page_counts, ["host"]).where(
            page_fraction >= self.min_share
        )
        return common.groupBy("host").agg(template_struct.alias("template"))


def _extract_host(url: str) -> Column:
    return lower(regexp_extract(text_of(url), HOST_PATTERN, 1))


def _outline_batch(sources: pa.Array) -> pa.Array:
    return pa.array(map(_build_outline, sources.to_pylist()), OUTLINE_TYPE)


def _build_outline(source: str) -> tuple[int, list[int]]:
    page = Page(source)
    main_text = "\n".join(block.text for block in PageRoles(page).main_blocks())
    subtree_hashes = {
        element.subtree_hash for element in page.elements if element.has_text
    }
    return xxh64_intdigest(main_text.encode()) >> 1, sorted(subtree_hashes)


def _extract_batch(sources: pa.Array, *templates: pa.Array) -> pa.Array:
    hash_sets = (
        (set(hashes.values.to_numpy().tolist()) for hashes in col) for col in templates
    )
    return pa.array(
        map(_extract_main_text, sources.to_pylist(), *hash_sets), EXTRACTION_TYPE
    )


def _extract_main_text(
    source: str, common: set[int], pervasive: set[int]
) -> tuple[str, int]:
    page = Page(source)
    roles = PageRoles(page)
    template_elements = _find_template_elements(page, roles, common, pervasive)
    if not (blocks := roles.main_blocks(template_elements)):
        template_elements = _find_template_elements(page, roles, pervasive, pervasive)
        blocks = roles.main_blocks(template_elements)
    num_template_blocks = sum(
        block.element in template_elements for block in page.blocks
    )
    return "\n".join(block.text for block in blocks), num_template_blocks


def _find_template_elements(
    page: Page, roles: PageRoles, common: set[int], pervasive: set[int]
) -> set[Element]:
    matched = set()
    for element in page.elements:
        is_prose = element.tag in PROSE_TAGS or element in roles.article
        if element.parent in matched or element.subtree_hash in (
            pervasive if is_prose else common
        ):
            matched.add(element)
    return matched
