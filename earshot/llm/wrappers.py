"""Main-text extraction from web pages, using wrappers induced from pages of the same host.

The DOM trees of a host's pages are aligned with simple tree matching (Yang, 1991; Zhai and Liu, 2005) and merged
into a single tree of slots. Text that is constant within its slot is treated as template, and the article is the
region whose slots contain the variable text. Menus, adverts and comments also vary, so link-heavy slots and
elements whose markup identifies them as boilerplate are excluded.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    floor,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    when,
    xxhash64,
)

from earshot.llm.dom import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    TEXT_TAG,
    Node,
    parse_html,
)
from earshot.llm.frames import id_column, text_column
from earshot.llm.texts import decode_texts
from earshot.operators.skew import (
    group_sum,
    lookup_join,
    with_grouped_windows,
    running_sum,
)
from earshot.sources.scratch import settled

MAIN_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
ROWS_PER_BATCH = 500

# Above this count, siblings with the same label are treated as a list and share one slot.
MAX_DISTINCT_SIBLINGS = 12

# Text is constant if it appears on this fraction of its slot's pages. Slots with variable text too need more pages.
CONSTANT_SHARE = 0.9
PAGES_FOR_OWN_SLOT = 2
PAGES_FOR_MIXED_SLOT = 5

# Constant text gets a near-zero weight, raised inside an article element, where it may be a duplicated story.
CONSTANT_WEIGHT, COPIED_WEIGHT = 0.01, 0.1

# Boost for regions with article markup or a headline, and the weight share needed to descend into a child.
ARTICLE_WEIGHT, DOMINANT_SHARE = 4, 0.6

# A slot is classified as a menu or as rotating content if links or recurring text exceed this fraction of its text.
BOILERPLATE_THRESHOLD = 0.8

# A layout is a page's sequence of structural tags, with class, id and role values truncated at the first digit.
LAYOUT_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(sorted(CONTAINER_TAGS - TABLE_TAGS | BOILERPLATE_TAGS))}|table)(?=[\s/>])[^<>]*+"
LAYOUT_TOKEN_PATTERN = r"""</?[a-z]++|\s(?:class|id|role)\s*+=\s*+["']?[a-z_ -]*+"""

# Number of leading tags used as the sort key, so that layouts with a common prefix end up adjacent.
OUTLINE_TAGS = 40


def parse_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def extract_main_text(pages: DataFrame, *, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id, url, text`` for each row, with the article's text blocks in page order, joined by newlines.

    Character references are decoded and whitespace, including ``<br>``, is collapsed to one space. Every page
    contributes to its own wrapper: a host's pages are sorted by layout and partitioned into cohorts of about
    ``cohort_pages``, which scales to hosts of any size and keeps pages with a rare layout together.

    A page with no host, or the only page of its host, cannot be aligned, so extraction falls back to its markup
    and text weights. Null HTML yields empty text. Duplicate pages count once during wrapper induction, and
    duplicate rows are preserved in the output.
    """
    pages_df = pages.select(
        id_column("page_id"),
        col("url").cast("string"),
        text_column("html").alias("html"),
    )
    pages_df = pages_df.withColumns(
        {
            "host": parse_host(col("url")),
            "layout": xxhash64(_layout_tokens(col("html"))),
        }
    )
    cohort_ranges = settled(_assign_cohort_ranges(pages_df, cohort_pages))
    with_ranges = lookup_join(
        pages_df, cohort_ranges, ["host", "layout"], "left"
    ).fillna({"first": 0, "n_cohorts": 1})
    row_hash = xxhash64("page_id", "url", "html")
    cohort = when(col("host").isNull(), row_hash).otherwise(
        col("first") + pmod(row_hash, "n_cohorts")
    )
    cohorts = with_ranges.select(*pages_df.columns, cohort.alias("cohort")).groupBy(
        "host", "cohort"
    )
    return cohorts.applyInArrow(
        _extract_cohort, "page_id long, url string, text string"
    )


def extract_site_texts(htmls: Sequence[str], layouts: Sequence[int] = ()) -> list[str]:
    """Extract the main text of each page in a small batch from one site.

    If ``layouts`` is given, each layout with enough distinct stories gets its own wrapper, so that other layouts
    do not mask its constant text. The remaining pages use a wrapper induced from all pages.
    """
    pages, pages_by_layout, wrappers = (
        [parse_html(html) for html in htmls],
        defaultdict(list),
        {},
    )
    for layout, page in zip(layouts, pages):
        pages_by_layout[layout].append(page)
    for group in pages_by_layout.values():
        if (
            len(group) < len(pages)
            and len(set(map(_near_duplicate_key, group))) >= PAGES_FOR_MIXED_SLOT
        ):
            wrappers |= dict.fromkeys(group, Wrapper(group))
    shared_wrapper = Wrapper(pages) if len(wrappers) < len(pages) else None
    return [
        "\n".join(wrappers.get(page, shared_wrapper).content(page)) for page in pages
    ]


@dataclass(slots=True, eq=False)
class Slot:
    """A position in a site's layout. ``fillers`` holds the nodes aligned to it as ``(page index, node)``."""

    label: str
    fillers: list[tuple[int, Node]]
    children: list["Slot"]
    weight: float = 0.0

    @property
    def tag(self) -> str:
        """The tag name of the slot's nodes."""
        return self.label.partition(" ")[0]


def match_trees(a: Slot, b: Slot) -> tuple[int, list]:
    """Find the largest top-down, order-preserving matching of two trees (simple tree matching).

    Returns its size and the matched children, each as ``(index in a, index in b, their matched children)``.
    """
    if a.label != b.label:
        return 0, []
    common_labels = {child.label for child in a.children} & {
        child.label for child in b.children
    }
    left, right = (
        [pair for pair in enumerate(tree.children) if pair[1].label in common_labels]
        for tree in (a, b)
    )
    row = [(0, None)] * (len(right) + 1)
    for i, child_a in left:
        prev_row, row = row, [(0, None)]
        for column, (j, child_b) in enumerate(right):
            size, child_matches = match_trees(child_a, child_b)
            matched = prev_row[column][0] + size, (
                (i, j, child_matches),
                prev_row[column][1],
            )
            skipped = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[-1][0]
                else row[-1]
            )
            row.append(matched if matched[0] > skipped[0] else skipped)
    (size, backpointer), matches = row[-1], []
    while backpointer:
        pair, backpointer = backpointer
        matches.append(pair)
    return size + 1, matches[::-1]


class Wrapper:
    """An extraction wrapper that merges pages into one slot tree and classifies their nodes."""

    def __init__(self, pages: list[Node]):
        self.pages = pages
        self.slots: dict[Node, Slot] = {}
        self.template: set[Node] = set()
        self.menus: set[Node] = set()
        self.rotating: set[Node] = set()
        root, index_by_text = Slot("body", [], []), {}
        for page in pages:
            page_index = index_by_text.setdefault(
                tuple(node.text for node in page.walk() if node.text),
                len(index_by_text),
            )
            tree = _collapse_to_slot([page], page_index)
            _merge_page(root, tree, match_trees(root, tree)[1])
        self._weigh(root, CONSTANT_WEIGHT, in_article=False)

    def content(self, page: Node) -> list[str]:
        """Return the text blocks of a page's article, prepending a variable headline located outside it."""
        region, in_article = page, False
        while child := self._dominant_child(region):
            region, in_article = child, in_article or child.is_article
        region_nodes = list(region.walk())
        prose_nodes = set(region.walk(PROSE_TAGS | TABLE_TAGS))
        titles = {
            descendant
            for node in region_nodes
            if in_article and node.tag == "h1"
            for descendant in node.walk()
        }

        def is_boilerplate(node: Node) -> bool:
            if in_article:
                return (
                    node in self.menus
                    and node not in prose_nodes
                    and node not in titles
                )
            return node in self.menus or (
                node in self.rotating and node not in prose_nodes
            )

        blocks = [
            node for node in region_nodes if node.text and not is_boilerplate(node)
        ]
        varying = [
            node for node in blocks if node not in self.template or node in titles
        ]
        # A mostly constant article is the same story served at several URLs, not template text.
        if not varying or (
            in_article
            and 2 * _count_chars(varying) < _count_chars(blocks)
            and self._is_one_story(blocks)
        ):
            varying = blocks
        if varying and not any(node.tag == "h1" for node in region_nodes):
            varying = self._headline(page, region) + varying
        return [node.text for node in varying]

    def _weigh(self, slot: Slot, constant_weight: float, in_article: bool) -> float:
        """Classify a subtree's text and return its total weight. Sets ``slot.weight`` to the mean per page."""
        self.slots.update((node, slot) for _, node in slot.fillers)
        if all(node.is_furniture for _, node in slot.fillers):
            return 0.0
        in_article = in_article or any(node.is_article for _, node in slot.fillers)
        if slot.tag not in PROSE_TAGS:
            constant_weight = (
                COPIED_WEIGHT if slot.tag in ("article", "main") else CONSTANT_WEIGHT
            )
        if slot.tag == TEXT_TAG:
            total = self._weigh_text(slot, constant_weight) * (
                ARTICLE_WEIGHT if in_article else 1
            )
        else:
            total = sum(
                self._weigh(child, constant_weight, in_article)
                for child in slot.children
            )
        has_headline = len(slot.children) > 1 and any(
            child.tag == "h1" for child in slot.children
        )
        total *= ARTICLE_WEIGHT if has_headline else 1
        slot.weight = total / len({page_index for page_index, _ in slot.fillers})
        return total

    def _weigh_text(self, slot: Slot, constant_weight: float) -> float:
        nodes = [node for _, node in slot.fillers]
        n_pages = len({page_index for page_index, _ in slot.fillers})
        doc_freq = Counter(
            text
            for _, text in {
                (page_index, node.text) for page_index, node in slot.fillers
            }
        )
        constant = [
            node for node in nodes if doc_freq[node.text] >= CONSTANT_SHARE * n_pages
        ]
        if n_pages >= (
            PAGES_FOR_OWN_SLOT if len(constant) == len(nodes) else PAGES_FOR_MIXED_SLOT
        ):
            self.template.update(constant)
        recurring = [node for node in nodes if 1 < doc_freq[node.text] < n_pages]
        if _count_chars(recurring) > BOILERPLATE_THRESHOLD * _count_chars(nodes):
            self.rotating.update(recurring)
        if sum(
            node.link_chars for node in nodes
        ) > BOILERPLATE_THRESHOLD * _count_chars(nodes):
            self.menus.update(node for node in nodes if node.link_chars)
        weights = (
            constant_weight if node in self.template else doc_freq[node.text] ** -2
            for node in nodes
        )
        return sum(
            (len(node.text) - node.link_chars) * weight
            for node, weight in zip(nodes, weights)
        )

    def _dominant_child(self, node: Node) -> Node | None:
        """Return the child container with most of the variable text, or None if the node itself is the article."""
        children = [
            (self.slots[child].weight, child)
            for child in node.children
            if not child.is_furniture
        ]
        if node.tag == "article" or not children:
            return None
        weight, best = max(children, key=lambda child: child[0])
        if best.tag in PROSE_TAGS or weight <= DOMINANT_SHARE * sum(
            weight for weight, _ in children
        ):
            return None
        is_named = best.tag != "div" or best.label != "div "
        peers = [
            child
            for _, child in children
            if child.tag in PROSE_TAGS or (is_named and child.label == best.label)
        ]
        has_peers = any(
            self._varies(peer)
            for peer in peers
            if peer is not best and peer.tag != "h1"
        )
        return None if has_peers and best.tag not in ("article", "main") else best

    def _varies(self, node: Node) -> bool:
        return bool(
            {descendant for descendant in node.walk() if descendant.text}
            - self.template
            - self.menus
            - self.rotating
        )

    def _is_one_story(self, blocks: list[Node]) -> bool:
        """Return whether the slot with the most variable text is itself mostly constant."""
        chars_by_slot = Counter()
        for node in blocks:
            chars_by_slot[self.slots[node]] += (
                0 if node in self.template else len(node.text)
            )
        nodes = [node for _, node in chars_by_slot.most_common(1)[0][0].fillers]
        return 2 * _count_chars(
            [node for node in nodes if node in self.template]
        ) > _count_chars(nodes)

    def _headline(self, page: Node, region: Node) -> list[Node]:
        """Return the text blocks of the last variable ``h1`` before the region."""
        blocks = []
        for node in page.walk():
            if node is region:
                break
            if node.tag == "h1" and self._varies(node):
                blocks = [descendant for descendant in node.walk() if descendant.text]
        return blocks


def _layout_tokens(html: Column) -> Column:
    tags = lower(array_join(regexp_extract_all(html, lit(LAYOUT_TAG_PATTERN), 0), ""))
    return regexp_extract_all(tags, lit(LAYOUT_TOKEN_PATTERN), 0)


def _assign_cohort_ranges(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Return each layout's cohort range as ``host, layout, first, n_cohorts``, for hosts that need several cohorts.

    With a host's pages sorted by layout, each layout is assigned the cohorts whose midpoints it spans. If it spans
    none, all of its pages go to the nearest cohort, so a cohort boundary never isolates a few of them.
    """
    tags = F.filter(_layout_tokens(col("html")), lambda token: token.startswith("<"))
    outline = array_join(F.slice(tags, 1, OUTLINE_TAGS), "").alias("outline")
    layouts = pages.filter("host IS NOT NULL").select("host", "layout", outline)
    counts = settled(layouts.groupBy(*layouts.columns).count())
    window_aggs = {"through": running_sum("count"), "total": group_sum("count")}
    cumulative = with_grouped_windows(
        counts, ["host"], ["outline", "layout"], window_aggs
    ).filter(col("total") > cohort_pages)
    scale = ceil(col("total") / cohort_pages) / col("total")
    start = (col("through") - col("count")) * scale
    end = col("through") * scale
    n_covered = floor(end + 0.5) - floor(start + 0.5)
    first = floor(when(n_covered > 0, start + 0.5).otherwise((start + end) / 2))
    return cumulative.select(
        "host",
        "layout",
        first.alias("first"),
        greatest(n_covered, lit(1)).alias("n_cohorts"),
    )


def _near_duplicate_key(page: Node) -> tuple[str, ...]:
    """Return a key shared by near-duplicate pages: the headings, or the full text if there are none."""
    roots = [node for node in page.walk() if node.tag in HEADING_TAGS] or [page]
    return tuple(node.text for root in roots for node in root.walk() if node.text)


def _count_chars(nodes: list[Node]) -> int:
    return sum(len(node.text) for node in nodes)


def _collapse_to_slot(nodes: list[Node], page_index: int) -> Slot:
    """Collapse nodes of one page into a slot, recursively grouping same-label paragraphs and list entries."""
    children = [child for node in nodes for child in node.children]
    label_counts = Counter(
        child.label for child in children if child.tag not in PROSE_TAGS
    )
    groups = {}
    for child in children:
        is_repeating = (
            child.tag in PROSE_TAGS or label_counts[child.label] > MAX_DISTINCT_SIBLINGS
        )
        groups.setdefault(child.label if is_repeating else child, []).append(child)
    slots = [_collapse_to_slot(group, page_index) for group in groups.values()]
    return Slot(nodes[0].label, [(page_index, node) for node in nodes], slots)


def _merge_page(wrapper: Slot, page: Slot, matches: list) -> None:
    """Merge a page's slots into the matching wrapper slots. Unmatched slots are inserted as optional slots."""
    wrapper.fillers += page.fillers
    children, wrapper_pos, page_pos = [], 0, 0
    for i, j, child_matches in matches:
        _merge_page(wrapper.children[i], page.children[j], child_matches)
        children += (
            wrapper.children[wrapper_pos:i]
            + page.children[page_pos:j]
            + [wrapper.children[i]]
        )
        wrapper_pos, page_pos = i + 1, j + 1
    wrapper.children = (
        children + wrapper.children[wrapper_pos:] + page.children[page_pos:]
    )


def _extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_counts, layouts = Counter(), {}
    for batch in batches:
        htmls = decode_texts(batch["html"])
        row_counts.update(
            zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), htmls)
        )
        layouts.update(zip(htmls, batch["layout"].to_pylist()))
    # Merge order can affect the result, so sort to make it independent of input row order.
    htmls = sorted(layouts)
    texts = dict(
        zip(htmls, extract_site_texts(htmls, [layouts[html] for html in htmls]))
    )
    results = (
        (page_id, url, texts[html]) for page_id, url, html in row_counts.elements()
    )
    while chunk := list(islice(results, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=MAIN_TEXT_SCHEMA
        )
