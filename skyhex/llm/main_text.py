"""Main text extraction from web pages using wrapper induction.

1. Reduce each page to an *outline*: its layout and a digest of each text block.
2. Merge each host's layouts into one tree using simple tree matching, a few at a time.
3. Align the host's pages with that tree and count the texts in each node, or *slot*. A slot whose
   texts repeat across pages is template; one whose texts vary is content.
4. Apply the resulting wrapper to each page.

Adverts and comments also vary. They are distinguished from the article by hints in the markup or,
if there are none, by where most of the varying text appears on the host's pages.

All counts use partial aggregation, and a wrapper stores shared markup only once, so no task has to
hold all of a host's pages.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyhex.llm.arrays import split_batches
from skyhex.llm.corpus import deduplicate_by_id
from skyhex.llm.dom import parse_page
from skyhex.llm.staging import StagingArea, stage
from skyhex.llm.tree_matching import Tree, label_paths, merged, prune_tree
from skyhex.llm.wrappers import Wrapper, candidate_blocks, digest, link_chars
from skyhex.operators.keyed import first_per_key, lookup_join

Batches = Iterator[pa.RecordBatch]

_HOST_PATTERN = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Minimum number of pages on which a text in a varying slot must appear to count as template.
_MIN_PAGES = 3

_TEXT_FIELDS = dict.fromkeys(("digest", "chars", "link_chars"), pa.int64())
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "host": pa.string(),
        "layout": pa.string(),
        "story": pa.int64(),
    }
    | {"blocks": pa.list_(pa.struct({"node": pa.int32(), **_TEXT_FIELDS}))}
)
_SLOT_TEXT_SCHEMA = pa.schema(
    {"host": pa.string(), "slot": pa.int32(), "opens": pa.bool_(), **_TEXT_FIELDS}
)
_PATH_SCHEMA = pa.schema(
    {"host": pa.string()} | dict.fromkeys(("page_id", "pages", "path"), pa.int64())
)
_TREE_SCHEMA = pa.schema(
    {"host": pa.string(), "pages": pa.int64(), "tree": pa.string()}
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and ``n_chars`` (in code points).

    Each article block becomes one line, with character references decoded and whitespace, including
    non-breaking spaces, collapsed to single spaces. A line break in the markup ends a block. Pass
    stored ``wrappers`` to process new pages from known hosts without repeating the induction.

    Null or empty ``html`` yields empty text. Malformed and very long markup is parsed in full. A
    page with no host, or the only page of its host, is classified from its own markup and text.
    Rows with a null ``page_id`` are dropped, duplicate ids keep the greatest row, and other columns
    are ignored.
    """
    pages = _prepare_pages(pages)
    wrappers = _induce_wrappers(pages) if wrappers is None else wrappers
    pages_with_wrappers = pages.join(wrappers, "host", "left")
    texts = pages_with_wrappers.mapInArrow(
        _extract_article_texts, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def induce_wrappers(pages: DataFrame, **options: float) -> DataFrame:
    """Induce one wrapper per ``host``: its ``tree`` as JSON and the tree's classified ``slots``.

    The tree is built by merging all of the host's layouts, about ``n_layouts`` at a time. Counts
    cover all pages, deduplicated by content. A slot is template if ``constant_share`` of its
    distinct texts repeat, as is any text that appears on that share of the slot's pages.
    """
    return _induce_wrappers(_prepare_pages(pages), **options)


def _prepare_pages(df: DataFrame) -> DataFrame:
    normalized = df.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("html"),
    )
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return deduplicate_by_id(normalized, "page_id", "html", "url").withColumn(
        "host", host
    )


def _induce_wrappers(
    pages: DataFrame, *, n_layouts: int = 16, constant_share: float = 0.8
) -> DataFrame:
    with StagingArea(pages.sparkSession) as scratch:
        pages_with_host = pages.dropna(subset="host").drop("url")
        outlines = pages_with_host.mapInArrow(
            _extract_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
        )
        outlines = scratch.stage(first_per_key(outlines, ["host", "story"], "page_id"))

        layouts = outlines.groupBy("host", "layout").agg(
            F.count("*").alias("pages"), F.min("page_id").alias("page_id")
        )
        trees = _merge_host_trees(
            _prune_unshared_nodes(scratch.stage(layouts)), n_layouts, scratch
        )

        slot_texts = outlines.join(trees, "host").mapInArrow(
            _extract_slot_texts, from_arrow_schema(_SLOT_TEXT_SCHEMA)
        )
        text_stats = slot_texts.groupBy("host", "slot", "digest").agg(
            F.count("*").alias("pages"),
            count_if("opens").alias("opened"),
            *(F.sum(column).alias(column) for column in ("chars", "link_chars")),
        )
        slots = _classify_slots(scratch.stage(text_stats), constant_share)
        return stage(trees.join(slots, "host", "left"))


def _prune_unshared_nodes(layouts: DataFrame) -> DataFrame:
    """Remove layout nodes whose label path appears on no other page of the host.

    Tree matching preserves labels and parents, so such a node can never be aligned. Its slot would
    add no information beyond the page itself, and the tree would grow with every page.
    """
    unshared_paths = (
        layouts.mapInArrow(_paths, from_arrow_schema(_PATH_SCHEMA))
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.min("page_id").alias("page_id"))
        .where("pages = 1")
        .groupBy("page_id")
        .agg(collect_list("path").alias("lone"))
    )
    return layouts.join(unshared_paths, "page_id", "left").mapInArrow(
        _prune_layouts, from_arrow_schema(_TREE_SCHEMA)
    )


def _merge_host_trees(trees: DataFrame, fan_in: int, scratch: StagingArea) -> DataFrame:
    """Repeatedly merge trees in small groups until each host has a single tree."""
    trees, finished = scratch.stage(trees), []
    n_partitions = ceil(F.count("*") / max(fan_in, 2)).alias("parts")
    trees_by_frequency = sort_array(collect_list(struct(-col("pages"), "tree")))["tree"]
    while not finished or not trees.isEmpty():
        partition_id = pmod(xxhash64("tree", lit(len(finished))), "parts").alias("part")
        groups = (
            lookup_join(trees, trees.groupBy("host").agg(n_partitions), "host")
            .groupBy("host", "parts", "tree")
            .agg(F.sum("pages").alias("pages"))
            .groupBy("host", "parts", partition_id)
            .agg(trees_by_frequency.alias("trees"), F.sum("pages").alias("pages"))
        )
        schema = "host string, parts long, pages long, tree string"
        merged_trees = scratch.stage(groups.mapInArrow(_merge_tree_groups, schema))
        finished.append(merged_trees.where("parts = 1").select("host", "tree"))
        trees = merged_trees.where("parts > 1").drop("parts")
    return reduce(DataFrame.union, finished)


def _classify_slots(text_stats: DataFrame, constant_share: float) -> DataFrame:
    slot_key = ["host", "slot"]
    is_repeated = col("pages") > 1
    slot_stats = text_stats.groupBy(slot_key).agg(
        F.sum("opened").alias("n_pages"),
        F.sum("chars").alias("n_chars"),
        (F.sum("link_chars") / F.sum("chars")).alias("linked"),
        (count_if(is_repeated) / F.count("*")).alias("recurring"),
    )
    constants = (
        lookup_join(text_stats.where(col("pages") >= _MIN_PAGES), slot_stats, slot_key)
        .where(col("pages") >= constant_share * col("n_pages"))
        .groupBy(slot_key)
        .agg(
            collect_list("digest").alias("constants"),
            F.sum("chars").alias("constant_chars"),
        )
    )
    # If most but not all of the text repeats, the pages are versions of the same article.
    is_boilerplate = 2 * col("constant_chars") < col("n_chars")
    max_chars_by_host = slot_stats.groupBy("host").agg(
        F.max("n_chars").alias("most_chars")
    )
    is_rotating = (col("recurring") >= constant_share) & (
        col("n_chars") < col("most_chars")
    )
    classification = struct(
        "slot",
        ((col("recurring") == 1) | is_rotating | (col("linked") > 0.5)).alias(
            "is_template"
        ),
        (col("n_chars") / col("n_pages")).alias("mean_chars"),
        when(is_boilerplate, col("constants")).alias("constants"),
    )
    slot_features = slot_stats.join(constants, slot_key, "left").join(
        max_chars_by_host, "host"
    )
    return slot_features.groupBy("host").agg(
        collect_list(classification).alias("slots")
    )


def _extract_outlines(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        rows = batch.to_pylist()
        for row in rows:
            page, char_counts, link_char_counts = (
                parse_page(row["html"]),
                Counter(),
                Counter(),
            )
            blocks = candidate_blocks(page)
            for block in blocks:
                key = block.element.number, digest(block.text)
                char_counts[key] += len(block.text)
                link_char_counts[key] += link_chars(block)
            prose = (
                block.text
                for block in blocks
                if 2 * link_chars(block) <= len(block.text)
            )
            row["layout"], row["story"] = json.dumps(page.layout), digest(
                "\n".join(prose)
            )
            row["blocks"] = [
                (*key, n_chars, link_char_counts[key])
                for key, n_chars in char_counts.items()
            ]
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _paths(batches: Batches) -> Batches:
    for batch in split_batches(batches, "layout"):
        rows = [
            row | {"path": digest(path)}
            for row in batch.to_pylist()
            for path in label_paths(_parse_layout(row["layout"]))
        ]
        yield pa.RecordBatch.from_pylist(rows, _PATH_SCHEMA)


def _prune_layouts(batches: Batches) -> Batches:
    for batch in split_batches(batches, "layout"):
        rows = batch.to_pylist()
        for row in rows:
            tree, unshared_digests = _parse_layout(row["layout"]), set(
                row["lone"] or ()
            )
            if unshared_digests:
                tree = prune_tree(
                    tree,
                    {
                        path
                        for path in label_paths(tree)
                        if digest(path) in unshared_digests
                    },
                )
            row["tree"] = json.dumps(tree)
        yield pa.RecordBatch.from_pylist(rows, _TREE_SCHEMA)


def _merge_tree_groups(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        trees = (
            reduce(merged, map(_parse_layout, layouts.as_py()))
            for layouts in batch["trees"]
        )
        groups = batch.select(["host", "parts", "pages"])
        yield groups.append_column(
            "tree", pa.array(map(json.dumps, trees), pa.string())
        )


def _extract_slot_texts(batches: Batches) -> Batches:
    """Emit one row per page, slot and text. ``opens`` flags a page's first text in each slot."""

    @lru_cache(maxsize=256)
    def align_layout(layout: str, tree: str) -> dict[int, int]:
        return Wrapper(tree).align(_parse_layout(layout))

    for batch in split_batches(batches, "tree"):
        rows = []
        for page in batch.to_pylist():
            slot_by_node = align_layout(page["layout"], page["tree"])
            seen_slots = set()
            for block in page["blocks"]:
                if (slot := slot_by_node.get(block["node"])) is not None:
                    slot_fields = {
                        "host": page["host"],
                        "slot": slot,
                        "opens": slot not in seen_slots,
                    }
                    rows.append(block | slot_fields)
                    seen_slots.add(slot)
        yield pa.RecordBatch.from_pylist(rows, _SLOT_TEXT_SCHEMA)


def _extract_article_texts(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        hosts = batch["host"].to_pylist()
        wrappers = {
            host: Wrapper(
                batch["tree"][row_index].as_py(), batch["slots"][row_index].as_py()
            )
            for host, row_index in dict(zip(hosts, count())).items()
        }
        pages = zip(hosts, map(parse_page, batch["html"].to_pylist()))
        texts = [wrappers[host].main_text(page) for host, page in pages]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _parse_layout(layout: str) -> Tree:
    return Tree.from_lists(json.loads(layout))
