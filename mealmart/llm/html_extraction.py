"""Extract the main text of web pages using wrapper induction over pages from the same host.

Each host's pages are hashed into cohorts of bounded size, so a skewed host with a third of all
pages is spread over many tasks while every page still contributes to a wrapper. A cohort's DOM
trees are aligned into one tree of slots using simple tree matching (Yang, 1991). Slots and texts
that are constant across pages are treated as template. Variable slots are content, and the article
is the region containing most of their text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.llm.dom import PROSE, TEXT, Node, parse_html
from mealmart.llm.workers import prepare_workers
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_MAX_COHORT_CHARS = 16_000_000
# Up to this many adjacent unnamed `div` siblings are treated as separate layout regions.
_LAYOUT_DIVS = 6
# Long lists of dissimilar siblings are aligned in chunks of this size to keep the runtime linear.
_STRETCH = 64
# Minimum ratio of repeated characters for a template slot, or of link characters for a menu slot.
_TEMPLATE_RATIO_THRESHOLD = 0.7
# A text is template if it appears on this fraction of its slot's pages and on a minimum number of
# pages. The minimum is higher inside an `article` element, where pages may share a real sentence.
_CONSTANT_RATIO_THRESHOLD = 0.8
_WITNESSES, _WITNESSES_IN_ARTICLE = 2, 5
# Score multipliers for locating the article: text inside `article` or `main`, text near the
# headline, and text repeated on other pages.
_DECLARED = 200
_NEAR_HEADLINE = 8
_REPEATED = 0.001


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract the article text from each row of `pages` (page_id, url, html).

    Returns page_id, url, text and n_chars. `text` is the full article with its headline, excluding
    menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments. Character
    references are decoded, whitespace is collapsed, and blocks are joined in document order with a
    single space.

    Null or empty HTML produces empty text. Pages without a host are grouped as one host. Duplicate
    pages count once during induction, so each duplicate row keeps its article. If a page has no
    others to compare with, extraction relies on its markup alone. Other columns are ignored, and
    empty input produces empty output.

    Args:
        cohort_pages: Approximate number of pages used to induce each wrapper.
    """
    prepare_workers(pages.sparkSession)
    host = F.lower(F.regexp_extract(fill_null("url", ""), _HOST_PATTERN, 1))
    pages_with_host = pages.select("page_id", "url", "html", host.alias("host"))
    cohort_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts = materialize(cohort_counts.where(F.col("n_cohorts") > 1), "hosts")
    salt = F.pmod(F.xxhash64("page_id", "url"), fill_null("n_cohorts", 1))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[i : i + 16] for batch in batches for i in range(0, len(batch), 16)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for _, cohort_rows in groupby(rows, itemgetter("cohort")):
            for chunk in _split_cohort(cohort_rows, 4 * cohort_pages):
                for row, text in zip(
                    chunk, extract_cohort_texts([row["html"] or "" for row in chunk])
                ):
                    row["text"] = text
                yield pa.RecordBatch.from_pylist(chunk, _RESULT_SCHEMA)

    return (
        lookup(pages_with_host, large_hosts, "host", spread_by=["page_id", "url"])
        .select(
            "page_id",
            *(F.make_valid_utf8(name).alias(name) for name in ("url", "html")),
            F.xxhash64("host", salt).alias("cohort"),
        )
        .repartition("cohort")
        .sortWithinPartitions("cohort", "page_id", "url", "html")
        .mapInArrow(extract_partition, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _split_cohort(pages: Iterator[dict], max_pages: int) -> Iterator[list[dict]]:
    """Split a cohort into chunks so duplicate rows or very long pages don't exhaust memory."""
    chunk, n_chars = [], 0
    for page in pages:
        if len(chunk) == max_pages or n_chars > _MAX_COHORT_CHARS:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(page)
        n_chars += len(page["html"] or "")
    yield chunk


def extract_cohort_texts(htmls: Sequence[str]) -> list[str]:
    """Induce a wrapper from a cohort of pages and use it to extract each page's main text."""
    wrapper = _Slot("body")
    blocks_by_html = {
        html: _drop_boilerplate_blocks(
            list(_align_node(wrapper, parse_html(html), (), {}))
        )
        for html in dict.fromkeys(htmls)
    }
    distinct_pages = {
        tuple(block.text for block in blocks): blocks
        for blocks in blocks_by_html.values()
    }
    for blocks in distinct_pages.values():
        for slot, text, n_linked in {
            (block.slot, block.text, block.n_linked) for block in blocks
        }:
            slot.pages_by_text[text] += 1
            slot.n_linked += n_linked
        for slot in {block.slot for block in blocks}:
            slot.n_pages += 1
    return [
        " ".join(block.text for block in _extract_article_blocks(blocks_by_html[html]))
        for html in htmls
    ]


@dataclass(eq=False)
class _Slot:
    """A wrapper tree node, with statistics on the texts aligned to it across pages."""

    label: str
    children: list["_Slot"] = field(default_factory=list)
    first_text: str = ""
    pages_by_text: Counter[str] = field(default_factory=Counter)
    n_pages: int = 0
    n_linked: int = 0

    @cached_property
    def n_chars(self) -> int:
        return sum(len(text) * n_pages for text, n_pages in self.pages_by_text.items())

    @cached_property
    def is_template(self) -> bool:
        n_repeated_chars = sum(
            len(text) * n for text, n in self.pages_by_text.items() if n > 1
        )
        return n_repeated_chars >= _TEMPLATE_RATIO_THRESHOLD * self.n_chars

    @cached_property
    def is_menu(self) -> bool:
        return self.n_linked >= _TEMPLATE_RATIO_THRESHOLD * self.n_chars


class _TextBlock(NamedTuple):
    """A text node's content, its wrapper slot and its ancestor path from the root."""

    text: str
    n_linked: int
    slot: _Slot
    path: tuple[Node, ...]

    def is_constant(self, min_pages: int) -> bool:
        threshold = max(min_pages, _CONSTANT_RATIO_THRESHOLD * self.slot.n_pages)
        return self.slot.pages_by_text[self.text] >= threshold

    def is_headline(self) -> bool:
        return self.path[-1].tag == "h1"

    def container_path(self) -> tuple[Node, ...]:
        """Return the path to the nearest enclosing container element."""
        depth = len(self.path)
        while self.path[depth - 1].tag not in (
            "body",
            "main",
            "article",
            "section",
            "div",
            "td",
        ):
            depth -= 1
        return self.path[:depth]


def _align_node(
    slot: _Slot, node: Node, ancestors: tuple[Node, ...], score_cache: dict
) -> Iterator[_TextBlock]:
    """Merge a DOM node into its wrapper slot and yield its text blocks in document order."""
    if node.tag == TEXT:
        slot.first_text = slot.first_text or node.text
        yield _TextBlock(node.text, node.n_linked, slot, ancestors)
        return
    runs = _group_child_runs(node)
    path = (*ancestors, node)
    run_to_slot = _match_children(slot.children, runs, score_cache)[1]
    existing_slots = slot.children
    merged_slots = []
    n_consumed = 0
    for run_idx, run in enumerate(runs):
        if run_idx in run_to_slot:
            merged_slots += existing_slots[n_consumed : run_to_slot[run_idx] + 1]
            n_consumed = run_to_slot[run_idx] + 1
        else:
            merged_slots.append(_Slot(run[0].label))
        for child in run:
            yield from _align_node(merged_slots[-1], child, path, score_cache)
    slot.children = merged_slots + existing_slots[n_consumed:]


def _group_child_runs(node: Node) -> list[list[Node]]:
    """Group consecutive children with the same label into runs that each share one slot."""
    runs = []
    for label, group in groupby(node.children, lambda child: child.label):
        run = list(group)
        runs += (
            [[child] for child in run]
            if label == "div" and len(run) <= _LAYOUT_DIVS
            else [run]
        )
    return runs


def _match(slot: _Slot, node: Node, score_cache: dict) -> int:
    """Return the simple tree matching score: the most nodes that can be paired top-down, in order.

    Identical text scores double, which anchors constant content to its slot.
    """
    if slot.label != node.label:
        return 0
    if node.tag == TEXT:
        return 1 + (node.text == slot.first_text)
    if (slot, node) not in score_cache:
        score_cache[slot, node] = (
            1 + _match_children(slot.children, _group_child_runs(node), score_cache)[0]
        )
    return score_cache[slot, node]


def _match_children(
    slots: list[_Slot], runs: list[list[Node]], score_cache: dict
) -> tuple[int, dict[int, int]]:
    """Return the score and run-to-slot index mapping of the best order-preserving alignment."""
    total_score, run_to_slot = 0, {}
    for start in range(0, min(len(slots), len(runs)), _STRETCH):
        slot_chunk = slots[start : start + _STRETCH]
        run_chunk = runs[start : start + _STRETCH]
        dp = [[0] * (len(slot_chunk) + 1)]
        for run in run_chunk:
            prev_row, row = dp[-1], [0]
            for i, slot in enumerate(slot_chunk):
                row.append(
                    max(
                        row[i],
                        prev_row[i + 1],
                        prev_row[i] + _match(slot, run[0], score_cache),
                    )
                )
            dp.append(row)
        total_score += dp[-1][-1]
        n_runs, n_slots = len(run_chunk), len(slot_chunk)
        while dp[n_runs][n_slots]:
            if dp[n_runs][n_slots] == dp[n_runs][n_slots - 1]:
                n_slots -= 1
            elif dp[n_runs][n_slots] == dp[n_runs - 1][n_slots]:
                n_runs -= 1
            else:
                n_runs, n_slots = n_runs - 1, n_slots - 1
                run_to_slot[start + n_runs] = start + n_slots
    return total_score, run_to_slot


def _drop_boilerplate_blocks(blocks: list[_TextBlock]) -> list[_TextBlock]:
    """Drop blocks inside boilerplate elements.

    Containers that hold most of the page's text and the headline or `main` content are exempt.
    """
    char_counts: Counter[Node] = Counter()
    for block in blocks:
        for node in block.path:
            char_counts[node] += len(block.text)
    content_containers = {
        node
        for block in blocks
        if block.is_headline() or any(node.tag == "main" for node in block.path)
        for node in block.path
        if node.tag in ("div", "form", "main", "article")
        and 2 * char_counts[node] > char_counts[block.path[0]]
    }
    boilerplate_nodes = {
        node for node in char_counts if node.furniture
    } - content_containers
    return [block for block in blocks if boilerplate_nodes.isdisjoint(block.path)]


def _extract_article_blocks(blocks: list[_TextBlock]) -> list[_TextBlock]:
    """Return the content blocks in the page's main region."""
    body_path = _find_body_path(blocks)
    if body_path is None:
        return []
    article = next(
        (node for node in reversed(body_path) if node.tag == "article"), None
    )
    region = [
        block for block in blocks if article in block.path
    ] or _expand_body_region(body_path, blocks)
    slot_scores: Counter[_Slot] = Counter()
    for block in region:
        slot_scores[block.slot] += _score_block(block)
    ((body_slot, _),) = slot_scores.most_common(1)
    min_pages = _WITNESSES_IN_ARTICLE if article else _WITNESSES

    def is_content(block: _TextBlock) -> bool:
        is_core = block.slot is body_slot or block.is_headline()
        if block.slot.is_menu and not is_core:
            return False
        # If even the body text repeats, the pages are near-duplicates and no template can be inferred.
        if body_slot.is_template and (
            article or is_core and block.path[-1].label == PROSE
        ):
            return True
        return not block.is_constant(min_pages) and (
            is_core or not block.slot.is_template
        )

    return list(filter(is_content, region))


def _find_body_path(blocks: list[_TextBlock]) -> tuple[Node, ...] | None:
    """Return the path to the container with the most variable text on this and aligned pages."""
    headlines = [
        block for block in blocks if block.is_headline() and not block.slot.is_template
    ]
    headline_containers = {block.container_path()[-1] for block in headlines}
    articles = {
        node for block in blocks for node in block.path if node.tag == "article"
    }
    if len(articles) > 1:
        # Teasers and comments are `article` elements too, but they lack the page's headline.
        articles &= {node for block in headlines for node in block.path}
    path_scores: Counter[tuple[Node, ...]] = Counter()
    for block in blocks:
        path = block.container_path()
        in_article = any(node.tag == "main" or node in articles for node in path)
        if in_article or not block.slot.is_menu:
            near_headline = not headline_containers.isdisjoint(path[1:][-2:])
            path_scores[path] += (
                _score_block(block)
                * _DECLARED**in_article
                * _NEAR_HEADLINE**near_headline
            )
    return max(path_scores, key=path_scores.get, default=None)


def _score_block(block: _TextBlock) -> float:
    """Score a block by its non-link length plus its slot's average, penalizing repeated text."""
    slot = block.slot
    if slot.pages_by_text[block.text] > 1:
        return len(block.text) * _REPEATED
    avg_length = (slot.n_chars - slot.n_linked) / len(slot.pages_by_text)
    return len(block.text) - block.n_linked + avg_length


def _expand_body_region(
    body_path: tuple[Node, ...], blocks: list[_TextBlock]
) -> list[_TextBlock]:
    """Return the blocks from the headline through the last body section.

    Used as a fallback when the body is not inside an `article` element.
    """
    sections = (
        _find_body_sections(*body_path[-2:]) if len(body_path) > 1 else set(body_path)
    )
    body_indices = [
        i for i, block in enumerate(blocks) if not sections.isdisjoint(block.path)
    ]
    headline_indices = [
        i
        for i, block in enumerate(blocks[: body_indices[-1] + 1])
        if block.is_headline() and not block.is_constant(_WITNESSES)
    ]
    return blocks[min(body_indices[:1] + headline_indices[-1:]) : body_indices[-1] + 1]


def _find_body_sections(parent: Node, body: Node) -> set[Node]:
    """Return `body`, siblings with the same label, and prose-only siblings sharing its headline."""

    def all_children_have_label(label: str, node: Node) -> bool:
        return all(child.label == label for child in node.children)

    match_by_label = body.label != "div" or all_children_have_label(TEXT, body)
    shares_headline = parent.tag != "body" and any(
        child.tag == "h1" for child in parent.children
    )
    return {body} | {
        sibling
        for sibling in parent.children
        if (match_by_label and sibling.label == body.label)
        or (shares_headline and all_children_have_label(PROSE, sibling))
    }
