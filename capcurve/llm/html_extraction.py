"""Extract the main text of web pages using wrappers inferred per host (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a union-free regular expression over tags and text, such as

    <nav>(<li>#link</li>)+</nav>(<div.note>"Sale!"</div>)?<div.story>(<p>#text</p>)+</div>

It starts as one page's token stream and is aligned with each further page of the host. Text that
differs becomes a slot, tags missing on one side become optional, and adjacent runs of the same
shape become a repeated group. Groups always span whole elements, so the expression is stored as a tree.

Each page is then aligned with its host's wrapper. The article is the element whose slots hold the most
prose across the whole host, which also finds a short article next to long comments. These statistics
override class names that only look like boilerplate. A wrapper also counts texts that recur on many
pages, so template text is detected even when it fills the same slot as the article's paragraphs.

Two wrappers are aligned the same way as a wrapper and a page. Only the pages' token streams are shuffled,
and their hashes determine the merge tree, so the result does not depend on input partitioning.
A wrapper retains every element it has seen, so it grows with the variety of a host's markup.
Unclosed tags can nest a page thousands of levels deep, so trees are traversed iteratively.
"""

import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from html import unescape
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from capcurve.sources.scratch import get_checkpoint_folder

PAGES_PER_MERGE = 256
MERGE_FAN_IN = 128
MAX_BROADCAST_BYTES = 32 << 20
# A wrapper above this size is sent once per bucket (share) of its host's pages, instead of with every page.
MAX_INLINE_BYTES = 32 << 10
PAGES_PER_SHARE = 20_000

# Template text thresholds: minimum fraction of a host's pages (for containers, for paragraphs) and minimum page count.
FIXED_BOX_SHARE, FIXED_PARAGRAPH_SHARE, FIXED_TEXT_PAGES = 0.2, 0.8, 4
# Fraction of a page's prose above which a MIXED or DOUBTFUL element is treated as the article.
MIXED_PROSE_SHARE, DOUBTFUL_PROSE_SHARE = 0.25, 0.7

# HTML elements grouped by function. All others are inline and do not break a text block.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set("p pre blockquote".split())
LIST_TAGS = set(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption".split()
)
SECTION_TAGS = set(
    "div section article main center address details summary hgroup fieldset".split()
)
FURNITURE_TAGS = set(
    "nav header footer aside form menu dialog button select template svg object video audio".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keywords in a class, id or role that indicate boilerplate (page furniture) or the article.
FURNITURE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that indicate user comments, which can be longer than the article.
COMMENT_WORDS = set("comment comments discussion disqus replies reply respond".split())
ARTICLE_WORDS = set("article content entry main post story".split())
# Headings that introduce user comments or links to related pages.
FURNITURE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|responses|replies)( \(\d+\))?|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

TEXT, LINK, GROUP = "#text", "#link", "#group"
# Roles inferred from markup: definite boilerplate, likely boilerplate, conflicting signals, or article.
FURNITURE, DOUBTFUL, MIXED, ARTICLE = "furniture", "doubtful", "mixed", "article"
_MARKED = (FURNITURE, DOUBTFUL, MIXED)

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Factoring "<" out of the alternatives lets the search skip over text instead of trying each character.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")
_BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | SECTION_TAGS | FURNITURE_TAGS
_SUBDIVISIONS = {"section", "ul", "ol", "li", "dl", "dd"}
# Open elements that a start tag closes implicitly. Every block tag also closes an open paragraph.
_ENDED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_ENDED_BY["tr"] = ("td", "th", "tr")

TextBlock = tuple[int, str]  # (offset in the page, text)
ShapePositions = dict[
    tuple, list[tuple[int, tuple]]
]  # sibling positions and shapes, keyed by (tag, name, role)


@dataclass(slots=True)
class SubtreeStats:
    """Aggregate statistics for a node and its descendants."""

    chars: int
    link_chars: int
    fresh_chars: float  # non-link characters; constant text is counted only once
    prose_chars: float  # fresh_chars outside definite boilerplate; a list of containers counts as one item
    has_slot: bool
    has_heading: bool
    has_main: bool  # contains a <main> or an <h1>
    has_article: bool
    last_offset: int


@dataclass(eq=False)
class Node:
    """An element, text block or sibling group in a page or wrapper tree."""

    tag: str
    name: str = ""  # the classes or id
    role: str = ""  # inferred from markup alone
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0  # text block length, summed over all occurrences
    constant: str | None = None  # the text if it never varied; None for a slot
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(
        default_factory=list
    )  # pages only: each occurrence of the text
    known: "Node | None" = None  # pages only: the matching wrapper node
    has_own_text: bool = (
        False  # pages only: has text at a position that no other page has
    )
    totals: SubtreeStats | None = None
    texts: Counter | None = None  # roots only: page count per text hash

    # Only valid once the tree is final. Cached so that the per-page cost does not grow with the wrapper's width.

    @cached_property
    def places(self) -> ShapePositions:
        return _index_shape_positions(
            [_shape_signature(child) for child in self.children]
        )

    @cached_property
    def movable(self) -> dict[tuple, "Node"]:
        """Children that may be matched out of order: repeated nodes, falling back to named optional nodes."""
        children = list(_iter_children(self))[::-1]
        named = {
            _shape_signature(child, 0): child
            for child in children
            if child.optional and child.name
        }
        return named | {
            _shape_signature(child, 0): child for child in children if child.repeated
        }

    @cached_property
    def shared_prose(self) -> float:
        """``fresh_chars`` per occurrence of this node, over its direct paragraphs that were seen more than once."""
        return (
            sum(
                paragraph.totals.fresh_chars
                for paragraph in _paragraphs(self)
                if paragraph.seen > 1
            )
            / self.seen
        )

    @cached_property
    def lists_untitled_boxes(self) -> bool:
        entries = [
            entry
            for entry in _iter_children(self)
            if entry.tag in SECTION_TAGS and entry.repeated
        ]
        return bool(entries) and not any(entry.totals.has_heading for entry in entries)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a wrapper for every host from all its pages, and use it to extract each page's article."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row (host, n_pages, human-readable pattern, wrapper) per host in ``pages`` (url, html).

    ``n_pages`` includes duplicates, but pages with identical markup and text are deduplicated for inference.
    Pages without a host or html are ignored. The result does not depend on row order or partitioning.
    """

    @arrow_udf("binary")
    def tokenize_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_tag = lru_cache(4096)(_read_tag)
        for batch in batches:
            yield pa.array(
                [
                    _serialize_wrapper(
                        _parse_html(html.as_py(), read_tag, keep_text=False)
                    )
                    for html in batch
                ],
                pa.binary(),
            )

    def merge_wrappers(group: pa.Table) -> pa.Table:
        wrapper, *others = group.sort_by("wrapper")["wrapper"].to_pylist()
        if others:
            merged = reduce(
                _generalise,
                reduce(
                    _push_partial_wrapper,
                    map(_deserialize_wrapper, [wrapper, *others]),
                    [],
                ),
            )
            # Prune rare texts. Pages are grouped by hash, so template text is well above this threshold in every group.
            min_pages = max(2, FIXED_BOX_SHARE * merged.seen / 4)
            merged.texts = Counter(
                {
                    text_hash: count
                    for text_hash, count in merged.texts.items()
                    if count >= min_pages
                }
            )
            wrapper = _serialize_wrapper(merged)
        n_pages = sum(group["n_pages"].to_pylist())
        return pa.table(
            group.select(["host", "part"])[:1].to_pydict()
            | {"n_pages": [n_pages], "wrapper": [wrapper]}
        )

    @arrow_udf("string")
    def format_patterns(wrappers: pa.Array) -> pa.Array:
        return pa.array(
            [
                _format_pattern(_deserialize_wrapper(wrapper.as_py()))
                for wrapper in wrappers
            ],
            pa.string(),
        )

    get_checkpoint_folder(pages.sparkSession)
    host_pages = pages.select(
        lower(regexp_extract("url", _HOST, 1)).alias("host"), "html"
    ).filter(col("host") != "")
    n_parts = ceil(F.count("*") / PAGES_PER_MERGE).alias("n_parts")
    large_hosts = (
        host_pages.groupBy("host").agg(n_parts).filter(col("n_parts") > 1).checkpoint()
    )
    max_parts, total_bytes = large_hosts.agg(
        F.max("n_parts"), F.sum(octet_length("host") + 64)
    ).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        large_hosts = broadcast(large_hosts)

    wrappers = (
        host_pages.filter(col("html") != "")
        .groupBy("host", tokenize_html("html").alias("wrapper"))
        .agg(F.count("*").alias("n_pages"))
        .join(large_hosts, "host", "left")
        .withColumn("part", pmod(xxhash64("wrapper"), coalesce("n_parts", lit(1))))
    )
    schema = "host string, part long, n_pages long, wrapper binary"
    remaining_parts = max_parts or 1
    wrappers = wrappers.groupBy("host", "part").applyInArrow(merge_wrappers, schema)
    while remaining_parts > 1:
        remaining_parts = -(-remaining_parts // MERGE_FAN_IN)
        parent_part = floor(col("part") / MERGE_FAN_IN)
        wrappers = (
            wrappers.withColumn("part", parent_part)
            .groupBy("host", "part")
            .applyInArrow(merge_wrappers, schema)
        )
    return wrappers.select(
        "host", "n_pages", format_patterns("wrapper").alias("pattern"), "wrapper"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return one row (page_id, url, text) per row of ``pages`` (page_id, url, html).

    The text is the full, untruncated article with its headline. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined in page order with a single space.
    Ties go to the first candidate article. Null, empty and boilerplate-only pages yield an empty
    string. A page without a host or wrapper is scored on its own. Ids may be null, duplicate rows
    get identical results, other columns are ignored, and empty input gives empty output.
    """
    get_checkpoint_folder(pages.sparkSession)
    n_buckets = ceil(col("n_pages") / PAGES_PER_SHARE)
    wrappers = wrappers.select(
        "host", "wrapper", n_buckets.alias("n_shares")
    ).checkpoint()
    row_bytes = length("host") + length("wrapper")
    total_bytes, max_row_bytes = wrappers.agg(
        F.sum(row_bytes), F.max(row_bytes)
    ).first()
    can_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES and (
        max_row_bytes or 0
    ) <= MAX_INLINE_BYTES

    host_pages = pages.select(
        "page_id", "url", "html", lower(regexp_extract("url", _HOST, 1)).alias("host")
    )
    host_pages = host_pages.withColumn("is_page", lit(True))
    if can_broadcast:
        input_df = host_pages.join(broadcast(wrappers), "host", "left")
    else:
        # Salt each host's pages into buckets, each preceded by a wrapper row. Pages with no wrapper are spread by hash.
        page_hash = xxhash64("page_id", "url", "html")
        salted_pages = host_pages.join(
            wrappers.select("host", "n_shares"), "host", "left"
        )
        salted_pages = salted_pages.withColumn(
            "share", coalesce(pmod(page_hash, col("n_shares")), page_hash)
        )
        replicated_wrappers = wrappers.withColumn(
            "share", explode(sequence(lit(0), col("n_shares") - 1))
        )
        input_df = (
            salted_pages.unionByName(
                replicated_wrappers.withColumn("is_page", lit(False)),
                allowMissingColumns=True,
            )
            .repartition("host", "share")
            .sortWithinPartitions("host", "is_page")
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(128 if can_broadcast else 1)
        def load_wrapper(serialized: bytes) -> Node:
            return _compute_subtree_stats(_deserialize_wrapper(serialized))

        read_tag = lru_cache(4096)(_read_tag)
        current_host = None
        wrapper = None
        for batch in batches:
            texts = []
            for host, html, serialized in zip(
                batch["host"].to_pylist(), batch["html"], batch["wrapper"]
            ):
                if host != current_host:
                    current_host = host
                    wrapper = (
                        load_wrapper(serialized.as_py())
                        if serialized.is_valid
                        else None
                    )
                page = _compute_subtree_stats(
                    _parse_html(html.as_py() or "", read_tag, keep_text=True)
                )
                _match_to_wrapper(page, wrapper or page)
                texts.append(
                    " ".join(
                        text for _, text in sorted(set(_extract_article_blocks(page)))
                    )
                )
            extracted = batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )
            yield extracted.filter(batch["is_page"])

    schema = input_df.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return input_df.mapInArrow(extract_partition, schema)


# Parsing: convert HTML to a token stream.


def _read_tag(tag: str, attributes: str) -> tuple[str, str]:
    """Return the name that distinguishes an element from others with its tag, and the role its markup implies."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Drop classes that encode the page's topic, numeric id or layout, since they do not describe the element.
    classes = [
        name
        for name in values.get("class", "").split()
        if not re.match(r"(?:has|with|no|tag|category)[-_]|.*[-_]\d{3,}$", name)
    ]
    if tag in HEADING_TAGS:
        values.pop(
            "id", None
        )  # A heading's id is just an anchor derived from its text.
    hints = [
        *classes,
        values.get("id", ""),
        values.get("role", ""),
        values.get("itemprop", ""),
    ]
    hint_tokens = [
        {word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", hint)}
        for hint in hints
    ]
    words = set().union(*hint_tokens)
    if tag in HEADING_TAGS or tag in ("thead", "tfoot", "tr", "th"):
        words -= {
            "header",
            "foot",
            "footer",
        }  # Here these refer to a section or table, not the page.
    is_hidden = "hidden" in values or re.search(
        r"display:\s*none", values.get("style", "")
    )
    if is_hidden or (tag in FURNITURE_TAGS and tag != "form"):
        role = FURNITURE
    elif tag != "form" and (tag in ("main", "h1") or not words & FURNITURE_WORDS):
        role = ARTICLE if tag in ("article", "main") or words & ARTICLE_WORDS else ""
    # In "post-comments" the article keyword only qualifies "comments"; in "post comments-open" it is its own class.
    elif tag == "article" or any(
        tokens & ARTICLE_WORDS and not tokens & FURNITURE_WORDS
        for tokens in hint_tokens
    ):
        role = MIXED
    else:
        role = FURNITURE if words & COMMENT_WORDS else DOUBTFUL
    name = "".join(f".{name}" for name in sorted(classes)) or re.sub(
        r"\d", "", f"#{values.get('id', '')}"
    )
    return _abbreviate_text(name.rstrip("#")), role


def _abbreviate_text(text: str) -> str:
    """Return short text unchanged, and long text as a readable prefix plus a hash of the full text."""
    return text if len(text) <= 40 else f"{text[:24]}…{_hash_text(text)}"


def _hash_text(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text.encode())


def _parse_html(html: str, read_tag, keep_text: bool) -> Node:
    """Parse a page into its simplest matching wrapper. Missing end tags are inferred and unmatched ones skipped."""
    stack, fragments, link_chars, offset = [Node(GROUP, texts=Counter())], [], 0, 0
    open_tags = Counter()
    in_link = in_code = False

    def flush_text_block() -> None:
        nonlocal link_chars
        if not fragments:
            return
        text = "".join(fragments)
        # Fast path: the plain space is the only printable whitespace character.
        text = (
            text.strip()
            if "  " not in text and text.isprintable()
            else " ".join(text.split())
        )
        if text:
            node = Node(
                LINK if 2 * link_chars > len(text) else TEXT,
                chars=len(text),
                constant=_abbreviate_text(text),
            )
            if keep_text:
                node.blocks = [(offset, text)]
            elif node.tag == TEXT:
                stack[0].texts[_hash_text(text)] = 1
            stack[-1].children.append(node)
        fragments.clear()
        link_chars = 0

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if len(element.children) > 1:
                _run_merges(_collapse_repeats(element))
            if element.children:
                stack[-1].children.append(element)

    # Append a sentinel so that trailing text is processed.
    for markup in _MARKUP.finditer(f"{html}<!"):
        if fragment := html[offset : markup.start()]:
            fragments.append(
                unescape(_LONG_NUMBER.sub(r"&#\1", fragment))
                if "&" in fragment
                else fragment
            )
            link_chars += len(fragments[-1].strip()) if in_link else 0
        offset = markup.end()
        is_end, tag = markup[2], (markup[3] or "").lower()
        if tag in ("br", "hr"):
            fragments.append(" ")
        elif tag == "a":
            in_link = not is_end and "href" in markup[4].lower()
        elif tag == "code":
            in_code = not is_end
        elif not tag or tag in VOID_TAGS or tag in ("html", "head", "body"):
            continue
        elif is_end:
            if tag in _BLOCK_TAGS or stack[-1].tag == tag:
                flush_text_block()
                if open_tags[tag]:
                    close_to_depth(
                        next(
                            depth
                            for depth in range(len(stack) - 1, 0, -1)
                            if stack[depth].tag == tag
                        )
                    )
                in_link = in_code = False
        else:
            name, role = read_tag(tag, markup[4])
            is_self_closing = markup[4].endswith("/") and (
                tag == "svg" or tag not in _BLOCK_TAGS
            )
            is_highlighting = in_code or stack[-1].tag == "pre"
            if not is_self_closing and (
                tag in _BLOCK_TAGS or (role in _MARKED and not is_highlighting)
            ):
                flush_text_block()
                while tag in _BLOCK_TAGS and stack[-1].tag in (
                    "p",
                    *_ENDED_BY.get(tag, ()),
                ):
                    close_to_depth(len(stack) - 1)
                stack.append(Node(tag, name, role))
                open_tags[tag] += 1
    offset += 1
    flush_text_block()
    close_to_depth(1)
    _run_merges(_collapse_repeats(stack[0]))
    return stack[0]


# Generalisation: align trees and resolve mismatches as slots, optional nodes or repeated groups.


def _shape_signature(node: Node, depth: int = 2) -> tuple:
    """Return the structural key that two nodes must share to count as occurrences of the same element."""
    if not depth or node.tag in PROSE_TAGS or not node.children:
        return node.tag, node.name, node.role, frozenset()
    return (
        node.tag,
        node.name,
        node.role,
        frozenset([_shape_signature(child, depth - 1) for child in node.children]),
    )


def _index_shape_positions(shapes: list[tuple]) -> ShapePositions:
    index = {}
    for position, shape in enumerate(shapes):
        index.setdefault(shape[:3], []).append((position, shape))
    return index


def _align_siblings(ours: list[tuple], theirs: ShapePositions) -> dict[int, int]:
    """Map positions in ``ours`` to positions in ``theirs``, in order, using the heaviest common subsequence.

    Only siblings with the same tag, name and role are compared (Hunt and Szymanski, 1977).
    """
    # ends[w] is the earliest position in theirs where a subsequence of weight > w ends; chains[w] links its pairs.
    ends, chains = [], []
    for i, shape in enumerate(ours):
        for j, other in reversed(theirs.get(shape[:3], ())):
            prefix_weight = bisect_left(ends, j)
            best_weight = bisect_right(ends, j)
            weight = (
                prefix_weight
                + 1
                + (shape == other)
                + (not shape[3].isdisjoint(other[3]))
            )
            if weight > best_weight:
                ends[best_weight:weight] = [j] * (weight - best_weight)
                chains[best_weight:weight] = [
                    (i, j, chains[prefix_weight - 1] if prefix_weight else None)
                ] * (weight - best_weight)
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        i, j, chain = chain
        pairs.append((i, j))
    return dict(reversed(pairs))


def _pair_siblings(
    ours: list[Node], theirs: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Align two sibling lists into pairs, pairing unmatched nodes with None."""
    if len(ours) == len(theirs) == 1 and _shape_signature(
        ours[0], 0
    ) == _shape_signature(theirs[0], 0):
        return [(ours[0], theirs[0])]
    our_shapes = [_shape_signature(node) for node in ours]
    their_shapes = [_shape_signature(node) for node in theirs]
    if our_shapes == their_shapes:
        return list(zip(ours, theirs))
    aligned = _align_siblings(our_shapes, _index_shape_positions(their_shapes))
    unmatched = set(range(len(theirs))) - set(aligned.values())

    # Wrappers can list the same alternatives in different orders, depending on page order. Match these by name.
    optional_positions = {
        our_shapes[i][:3]: i
        for i, node in enumerate(ours)
        if node.name and node.optional and i not in aligned
    }
    reordered = {}
    for j in sorted(unmatched):
        if theirs[j].optional and their_shapes[j][:3] in optional_positions:
            reordered[optional_positions.pop(their_shapes[j][:3])] = theirs[j]
            unmatched.remove(j)

    pairs, our_start, their_start = [], 0, 0
    for our_stop, their_stop in [*aligned.items(), (len(ours), len(theirs))]:
        pairs += [(ours[i], reordered.get(i)) for i in range(our_start, our_stop)]
        pairs += [
            (None, theirs[j]) for j in range(their_start, their_stop) if j in unmatched
        ]
        if our_stop < len(ours):
            pairs.append((ours[our_stop], theirs[their_stop]))
        our_start, their_start = our_stop + 1, their_stop + 1
    return pairs


def _generalise(ours: Node, theirs: Node) -> Node:
    """Generalise ``ours`` in place to also match everything ``theirs`` does. ``theirs`` must not be reused."""
    _run_merges(_merge_node(ours, theirs))
    ours.texts.update(theirs.texts)
    return ours


def _run_merges(merges: Iterator[tuple[Node, Node]]) -> None:
    """Merge the yielded pairs depth-first, completing all nested merges before requesting the next pair."""
    stack = [merges]
    while stack:
        if pair := next(stack[-1], None):
            stack.append(_merge_node(*pair))
        else:
            stack.pop()


def _merge_node(ours: Node, theirs: Node) -> Iterator[tuple[Node, Node]]:
    """Merge ``theirs`` into ``ours`` and yield the child pairs that still need merging."""
    ours.optional |= theirs.optional
    ours.repeated |= theirs.repeated
    ours.seen += theirs.seen
    ours.chars += theirs.chars
    ours.blocks += theirs.blocks
    if ours.constant != theirs.constant:
        ours.constant = None
    if ours.children or theirs.children:
        children, mismatched = [], False
        for our_child, their_child in _pair_siblings(ours.children, theirs.children):
            children.append(our_child or their_child)
            if our_child and their_child:
                yield our_child, their_child
            else:
                mismatched |= not children[-1].optional or not our_child
                children[-1].optional = True
        ours.children = children
        if mismatched:
            yield from _collapse_repeats(ours)


def _push_partial_wrapper(partials: list[Node], tree: Node) -> list[Node]:
    """Push a tree onto the stack of partial wrappers waiting to be merged.

    As in merge sort, wrappers with similar page counts merge first, so a wide one is not traversed for every page.
    """
    while partials and partials[-1].seen < max(16, 2 * tree.seen):
        tree = _generalise(partials.pop(), tree)
    partials.append(tree)
    return partials


def _collapse_repeats(parent: Node) -> Iterator[tuple[Node, Node]]:
    """Collapse adjacent, identically shaped sequences of up to three children into a repeated group.

    A few similar containers may be distinct parts of a layout, so they only count as a list once
    a mismatch shows that their number varies. Yields the pairs that need merging.
    """
    nodes = parent.children
    for period in (1, 2, 3):
        if len(nodes) < 2 * period:
            break
        shapes = [_shape_signature(node) for node in nodes]
        collapsed = []
        start = 0
        while start < len(nodes):
            stop = start + period
            while (
                stop < len(nodes)
                and shapes[stop : stop + period] == shapes[start : start + period]
            ):
                stop += period
            run, n_repeats = nodes[start:stop], (stop - start) // period
            is_list = n_repeats > 1 and (
                n_repeats > 4
                or all(
                    node.tag in PROSE_TAGS or node.tag in ("li", "dt", "dd", TEXT, LINK)
                    for node in run
                )
                or any(node.optional or (node.repeated and period == 1) for node in run)
            )
            if not is_list:
                collapsed.append(nodes[start])
                start += 1
                continue
            is_optional = all(node.optional for node in run)
            if period > 1:
                run = [
                    Node(GROUP, children=run[i : i + period])
                    for i in range(0, len(run), period)
                ]
            while len(run) > 1:
                yield from zip(run[::2], run[1::2])
                run = run[::2]
            collapsed.append(run[0])
            collapsed[-1].repeated, collapsed[-1].optional, start = (
                True,
                is_optional,
                stop,
            )
        nodes = collapsed
    parent.children = nodes


def _format_pattern(wrapper: Node) -> str:
    fragments, stack = [], [wrapper]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            continue
        if node.tag in (TEXT, LINK):
            start = node.tag if node.constant is None else f'"{node.constant}"'
            end = ""
        else:
            start, end = (
                ("", "")
                if node.tag == GROUP
                else (f"<{node.tag}{node.name}>", f"</{node.tag}>")
            )
        if node.repeated or node.optional:
            quantifier = ("*" if node.optional else "+") if node.repeated else "?"
            start, end = f"({start}", f"{end}){quantifier}"
        fragments.append(start)
        stack += [end, *reversed(node.children)]
    return "".join(fragments)


def _serialize_wrapper(wrapper: Node) -> bytes:
    """Serialize the nodes (breadth-first, each with its child count) and the text counts as compressed JSON."""
    nodes = [
        [
            n.tag,
            n.name,
            n.role,
            n.optional,
            n.repeated,
            n.seen,
            n.chars,
            n.constant,
            len(n.children),
        ]
        for n in _descendants(wrapper)
    ]
    return zlib.compress(
        json.dumps([nodes, wrapper.texts], separators=(",", ":")).encode(), level=1
    )


def _deserialize_wrapper(wrapper: bytes) -> Node:
    records, text_counts = json.loads(zlib.decompress(wrapper))
    nodes = [Node(*fields[:-1]) for fields in records]
    nodes[0].texts = Counter(text_counts)
    children = iter(nodes[1:])
    for node, fields in zip(nodes, records):
        node.children = list(islice(children, fields[-1]))
    return nodes[0]


# Extraction: match a page to its wrapper and locate the article using the wrapper's statistics.


def _match_to_wrapper(page: Node, wrapper: Node) -> None:
    """Link each page node to its matching wrapper node, or to itself if there is no match."""
    page.known, nodes = wrapper, _descendants(page)
    for node in nodes:
        can_align = node.children and node.known is not node
        aligned = (
            _align_siblings(
                [_shape_signature(child) for child in node.children], node.known.places
            )
            if can_align
            else {}
        )
        for position, child in enumerate(node.children):
            if position in aligned:
                child.known = node.known.children[aligned[position]]
            else:
                child.known = (
                    node.known.movable.get(_shape_signature(child, 0), child)
                    if can_align
                    else child
                )
    for node in reversed(nodes):
        if node.children:
            node.has_own_text = any(child.has_own_text for child in node.children)
        else:
            node.has_own_text = node.known.seen <= node.seen


def _iter_children(node: Node) -> Iterator[Node]:
    """Yield an element's children, flattening groups."""
    for child in node.children:
        if child.tag == GROUP:
            yield from _iter_children(child)
        else:
            yield child


def _descendants(node: Node) -> list[Node]:
    nodes = [node]
    for parent in nodes:
        nodes += parent.children
    return nodes


def _compute_subtree_stats(tree: Node) -> Node:
    """Populate ``totals`` bottom-up for every node of a finalised tree."""
    for node in reversed(_descendants(tree)):
        fresh_chars = (
            node.chars / (1 if node.constant is None else node.seen)
            if node.tag == TEXT
            else 0
        )
        totals = node.totals = SubtreeStats(
            chars=node.chars,
            link_chars=node.chars if node.tag == LINK else 0,
            fresh_chars=fresh_chars,
            prose_chars=fresh_chars,
            has_slot=node.chars > 0 and node.constant is None,
            has_heading=node.tag in HEADING_TAGS,
            has_main=node.tag in ("main", "h1"),
            has_article=node.tag == "article",
            last_offset=max(node.blocks)[0] if node.blocks else 0,
        )
        for child in node.children:
            totals.chars += child.totals.chars
            totals.link_chars += child.totals.link_chars
            totals.fresh_chars += child.totals.fresh_chars
            if child.role != FURNITURE:
                weight = (
                    min(1, node.seen / child.seen)
                    if child.tag in SECTION_TAGS or child.tag == "li"
                    else 1
                )
                totals.prose_chars += weight * child.totals.prose_chars
            totals.has_article |= child.totals.has_article
            totals.has_slot |= child.totals.has_slot
            totals.has_heading |= child.totals.has_heading
            totals.has_main |= child.totals.has_main
            totals.last_offset = max(totals.last_offset, child.totals.last_offset)
    return tree


def _paragraphs(node: Node) -> list[Node]:
    """Return an element's direct paragraphs. A single-paragraph ``div`` counts if it repeats or is under a heading."""
    children = [child for child in _iter_children(node) if child.role not in _MARKED]
    starts_with_heading = bool(children) and children[0].tag in ("h1", "h2")

    def is_paragraph(child: Node) -> bool:
        is_wrapped = (
            child.tag == "div"
            and (child.repeated or starts_with_heading)
            and len(child.children) == 1
        )
        child = (
            child.children[0]
            if is_wrapped and not child.children[0].repeated
            else child
        )
        return child.tag == TEXT or child.tag in PROSE_TAGS

    return list(filter(is_paragraph, children))


def _is_boilerplate(node: Node, page: Node) -> bool:
    """Return whether an element's markup or title identifies it as boilerplate.

    Markup can give false positives. An id that is a slug of the title, such as "social-history", is only
    an anchor, and a form or "sidebar-layout" containing most of the prose is the page or its article.
    """
    first_child = next(_iter_children(node), node)
    has_title = (
        node.tag in ("div", "section")
        and first_child.tag in HEADING_TAGS - {"h1"}
        and not first_child.repeated
    )
    heading = first_child.children[0] if has_title else None
    title = heading.blocks[0][1] if heading and heading.constant else ""
    is_anchor = " " in title and node.name == _abbreviate_text(
        "#" + "-".join(re.findall(r"[^\W\d]+", title.lower()))
    )
    if node.role not in _MARKED or is_anchor:
        return bool(FURNITURE_HEADING.fullmatch(title))
    is_layout_container = node.totals.has_main and node.tag != "header"
    if is_layout_container and 2 * node.totals.fresh_chars > page.totals.fresh_chars:
        return False
    return bool(FURNITURE_HEADING.fullmatch(title)) or not _contains_main_text(
        node, page
    )


def _contains_main_text(node: Node, page: Node) -> bool:
    """Return whether a non-repeated element with boilerplate hints has enough variable text to be the article."""
    if (
        node.role == FURNITURE
        or node.tag in PROSE_TAGS
        or node.repeated
        or node.known.repeated
    ):
        return False

    def mean_prose_chars(element: Node) -> float:
        return element.known.totals.prose_chars / element.known.seen

    top_level_chars = sum(
        mean_prose_chars(child) for child in page.children if child.role != FURNITURE
    )
    host_ratio = mean_prose_chars(node) / max(
        mean_prose_chars(page), top_level_chars, 1
    )
    page_ratio = node.totals.prose_chars / node.seen / max(page.totals.prose_chars, 1)
    has_host_stats = node.known.seen > 2
    if node.role == MIXED:
        return (host_ratio if has_host_stats else page_ratio) > MIXED_PROSE_SHARE
    return (
        host_ratio if has_host_stats else page_ratio * node.totals.has_article
    ) > DOUBTFUL_PROSE_SHARE


def _is_link_or_template_block(node: Node, article_varies: bool) -> bool:
    """Return whether an element inside the article has high link density or contains only template text."""
    if node.tag in (GROUP, "h1", "li", "tr", "td", "th") or (
        node.tag in PROSE_TAGS and not node.name
    ):
        return False
    host_stats = node.known.totals
    page_stats = node.totals
    # Link blocks and text blocks can share a slot, so weight this page's link density above the host's.
    if (
        node.tag not in PROSE_TAGS
        and host_stats.link_chars / host_stats.chars
        + 2 * page_stats.link_chars / page_stats.chars
        >= 2
    ):
        return True
    is_constant = article_varies and node.known.seen > 2 and not host_stats.has_slot
    if not is_constant or (node.tag in LIST_TAGS and not node.name):
        return False
    # Text unique to this page also looks constant, but is not part of the template.
    return not node.has_own_text or node.known is node


def _remove_template_text(
    block_tags: dict[TextBlock, str], body: Node, wrapper: Node
) -> list[TextBlock]:
    """Filter the host's template lines out of an article, given a mapping of its blocks to their enclosing tags.

    Headings, lists and tables are always kept, as is a mostly recurring article (e.g. on a host of near-duplicates).
    """

    def is_frequent(block: TextBlock, min_fraction: float) -> bool:
        return wrapper.texts[_hash_text(block[1])] >= max(
            FIXED_TEXT_PAGES, min_fraction * wrapper.seen
        )

    def count_chars(blocks: Iterable[TextBlock]) -> int:
        return sum(len(text) for _, text in blocks)

    candidates = [
        block for block, tag in block_tags.items() if tag == "p" or tag in SECTION_TAGS
    ]
    sitewide_blocks = {
        block for block in candidates if is_frequent(block, FIXED_PARAGRAPH_SHARE)
    }
    container_blocks = {
        block
        for block in candidates
        if block_tags[block] != "p" and is_frequent(block, FIXED_BOX_SHARE)
    } - sitewide_blocks
    content_chars = count_chars(
        block for block, tag in block_tags.items() if tag not in HEADING_TAGS
    ) - count_chars(sitewide_blocks | container_blocks)
    mean_body_chars = body.known.totals.chars / body.known.seen
    template_blocks = (
        sitewide_blocks
        if content_chars
        and count_chars(sitewide_blocks) < max(content_chars, mean_body_chars / 2)
        else set()
    )
    template_blocks |= (
        container_blocks if count_chars(container_blocks) < content_chars else set()
    )
    return [block for block in block_tags if block not in template_blocks]


def _find_trailing_comments(body: Node) -> Node | None:
    """Return the article's last child if it is an optional list of containers without headings, otherwise None."""
    last_child = list(_iter_children(body))[-1]
    is_comment_list = (
        last_child.tag in ("div", "section")
        and last_child.known.optional
        and last_child.known.lists_untitled_boxes
    )
    return last_child if is_comment_list else None


def _score_candidates(
    page: Node,
) -> tuple[dict[Node, float], dict[Node, Node | None], list[TextBlock]]:
    """Return the scores and parents of candidate article containers, in page order, along with the headlines.

    The score is ``fresh_chars`` per occurrence in a container's direct paragraphs, weighted towards
    host-level statistics. A comment list therefore scores only as much as one comment. A paragraph
    seen only once on the host contributes only to its own page's score.
    """
    scores, parents, headlines = {}, {}, []

    def score_prose(node: Node) -> float:
        page_chars = sum(
            paragraph.totals.fresh_chars * (4 if paragraph.known.seen == 1 else 1)
            for paragraph in _paragraphs(node)
        )
        return 3 * node.known.shared_prose + page_chars / node.seen

    stack = [(page, None, False)]
    while stack:
        node, parent, in_article = stack.pop()
        if node.tag in ("h1", "header") or _is_boilerplate(node, page):
            # Treat a heading in boilerplate as the site name, unless it is in the article or varies by page.
            for heading in (
                descendant
                for descendant in _descendants(node)
                if descendant.tag == "h1"
            ):
                texts = [text for text in heading.children if text.blocks]
                is_slot = any(text.known.constant is None for text in texts)
                if (
                    is_slot
                    or in_article
                    or (node is heading and heading.known.seen < 3)
                ):
                    headlines.extend(block for text in texts for block in text.blocks)
        elif node.children and node.tag not in PROSE_TAGS:
            in_article |= node.role in (ARTICLE, MIXED)
            weight = (3 if in_article else 1) * (
                2 if any(child.tag == "h1" for child in node.children) else 1
            )
            scores[node], parents[node] = weight * score_prose(node), parent
            stack += reversed(
                [(child, node, in_article) for child in _iter_children(node)]
            )
    return scores, parents, headlines


def _extract_article_blocks(page: Node) -> list[TextBlock]:
    """Return the article's text blocks from a page that has been matched to its wrapper."""
    scores, parents, headlines = _score_candidates(page)
    top_score = max(scores.values(), default=0)
    if not top_score:
        return headlines

    def get_path(node: Node) -> list[Node]:
        ancestors = [node]
        while parent := parents[ancestors[-1]]:
            ancestors.append(parent)
        return ancestors[::-1]

    # Comments may outscore the article, but they come after it, so take the first high-scoring
    # candidate that does not end before the headline.
    best = max(scores, key=scores.get)
    best_ancestors = set(get_path(best)[:-1])
    headline = min(
        (block for block in headlines if block[0] <= best.totals.last_offset),
        default=None,
    )
    candidates = (
        node
        for node, score in scores.items()
        if score >= 0.4 * top_score and node not in best_ancestors
    )
    path = get_path(
        next(node for node in candidates if node.totals.last_offset >= headline[0])
        if headline
        else best
    )

    # Unnamed sections and lists under a headline belong to the element that contains the headline.
    depth = max(
        depth
        for depth, node in enumerate(path)
        if node.name or node.tag not in _SUBDIVISIONS
    )
    if any(node.tag == "h1" for node in path[depth].children):
        path = path[: depth + 1]

    # Use the enclosing <article> if there is one, otherwise the element and the siblings that continue it.
    body = path[-1]
    siblings = list(_iter_children(path[-2])) if len(path) > 1 else []
    under_headline = any(node.tag == "h1" for node in siblings)
    if articles := [node for node in path if node.tag == "article"]:
        regions = articles[-1:]
    elif body.name or body.tag in _SUBDIVISIONS:
        regions = [
            node
            for node in siblings
            if _shape_signature(node, 0) == _shape_signature(body, 0)
        ]
    else:
        regions = (
            [
                node
                for node in siblings
                if _shape_signature(node, 1) == _shape_signature(body, 1)
            ]
            if under_headline
            else [body]
        )
    if under_headline and not articles:
        regions += [
            node
            for node in siblings
            if node.tag in PROSE_TAGS - {"h1"} and not node.name
        ]

    article_varies = body.known.totals.has_slot
    comments = _find_trailing_comments(body)

    regions = [region for region in regions if not _is_boilerplate(region, page)]
    block_tags = {}
    stack = [(child, region.tag) for region in regions for child in region.children]
    while stack:
        node, tag = stack.pop()
        if node is comments or node.tag == "article" or _is_boilerplate(node, page):
            continue
        if node.children and _is_link_or_template_block(node, article_varies):
            continue
        block_tags |= dict.fromkeys(node.blocks, tag)
        stack += [
            (child, tag if node.tag == GROUP else node.tag) for child in node.children
        ]
    blocks = _remove_template_text(block_tags, body, page.known)
    return (
        [headline, *blocks]
        if headline and set(headlines).isdisjoint(blocks)
        else blocks
    )
