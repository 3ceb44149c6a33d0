"""Finding benchmark items in documents, verbatim or lightly edited, by q-gram filtering and banded alignment.

The benchmark goes to the documents, so the search shuffles nothing and no source, copy or passage can be hot.
Its size is measured first: one above ``index_chars`` is split into parts of about that size, with one scan for each.
Only the matches are kept between scans, and they are joined back to the documents at the end.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, size, sort_array

from tillcast.functions.sql import aggregate, with_columns
from tillcast.llm.kernels.qgrams import MatchRule, PassageIndex
from tillcast.llm.rows import DOCUMENT_KEY, join_key_table, temp_column_name
from tillcast.llm.texts import map_texts, to_utf8_bytes
from tillcast.operators.cleaning import union_tables
from tillcast.session import materialize

MAX_INDEX_CHARS = 1_000_000
_MATCHES_TYPE = (
    "array<struct<item_id: bigint, start: int, end: int, edits: int, share: double>>"
)


@dataclass(frozen=True)
class CommonPhraseFilter:
    """Items such as "None of the above", which are all over a corpus without anything having leaked.

    These have at most ``max_chars`` and occur in more than ``max_docs`` documents and ``max_share`` of all. A longer
    item is a leak however often it has been copied.
    """

    max_chars: int = 40
    max_share: float = 0.01
    max_docs: int = 3


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = MAX_INDEX_CHARS,
    matches: str = "matches",
) -> DataFrame:
    """``docs`` with the column ``matches``, added or replaced, which lists the benchmark items that occur in ``text``.

    ``benchmark`` has ``item_id`` and ``text``. A match has the ``item_id``, the character offsets ``start`` (from 0)
    and ``end`` (exclusive) around the matched passages, the ``edits`` of the closest one, and the ``share`` of the
    item's passages that were found.

    Texts are searched whole, and all rows and columns are kept. Null and empty texts match nothing, on either side, and
    so does an empty benchmark. An item's id may be null, and a repeated item is listed once.
    """
    matchers = _build_matchers(benchmark, rule, index_chars)
    if len(matchers) == 1:
        return docs.withColumn(matches, sort_array(matchers[0]()))
    # Left in one plan, the scans would fuse, and every task would hold all parts at once.
    hits = (
        materialize(docs.select(expr(DOCUMENT_KEY).alias("row_key"), explode(own())))
        for own in matchers
    )
    name = temp_column_name()
    listing = aggregate(
        union_tables(hits), ["row_key"], **{name: "sort_array(collect_set(col))"}
    )
    return with_columns(
        join_key_table(docs, DOCUMENT_KEY, listing, "left"),
        **{matches: f"nvl({name}, array())"},
    ).drop(name)


def common_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    stock: CommonPhraseFilter = CommonPhraseFilter(),
) -> DataFrame:
    """``(item_id, text, n_docs)`` of the benchmark's stock phrases. If it has no short item, no text is read."""
    short = (
        benchmark.where(f"length(text) <= {stock.max_chars}")
        .select("item_id", "text")
        .distinct()
    )
    texts = docs.select("text")
    by_text = with_columns(short, item_id="xxhash64(text)")
    if short.isEmpty():
        texts = texts.limit(0)
    found = mark_contamination(texts, by_text, rule).selectExpr(
        "explode(matches.item_id) AS text_hash"
    )
    most = max(stock.max_docs, stock.max_share * texts.count())
    common = aggregate(found, ["text_hash"], n_docs="count(*)").where(
        f"n_docs > {most}"
    )
    return (
        with_columns(short, text_hash="xxhash64(text)")
        .join(common, "text_hash")
        .drop("text_hash")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = MAX_INDEX_CHARS,
    stock: CommonPhraseFilter = CommonPhraseFilter(),
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``mark_contamination`` finds only ``common_items``."""
    common = materialize(common_items(docs, benchmark, rule, stock))
    matches = temp_column_name()
    if n_common := common.count():
        warnings.warn(
            f"{n_common} benchmark items are too common to drop a document; see common_items",
            stacklevel=2,
        )
        benchmark = benchmark.join(common, "text", "left_anti")
    return (
        mark_contamination(docs, benchmark, rule, index_chars, matches)
        .where(size(matches) == 0)
        .drop(matches)
    )


def _build_matchers(
    benchmark: DataFrame, rule: MatchRule, index_chars: int
) -> list[Callable[[], Column]]:
    """For each part of the benchmark, a function that fetches it and gives the list of its items found in ``text``."""
    items = benchmark.select(
        col("item_id").cast("bigint"), to_utf8_bytes().alias("text")
    ).distinct()
    n_parts = (items.selectExpr("sum(length(text))").first()[0] or 0) // index_chars + 1

    def matcher(part: int) -> Column:
        own = items.where(
            f"pmod(xxhash64(item_id, text), {n_parts}) = {part}"
        ).toArrow()
        return map_texts(
            _Matcher(own["item_id"].to_pylist(), own["text"].to_pylist(), rule),
            _MATCHES_TYPE,
        )

    return [partial(matcher, part) for part in range(n_parts)]


class _Matcher:
    """Travels as plain texts, and builds their much larger index once in each task."""

    def __init__(
        self, ids: Sequence[int | None], items: Sequence[bytes], rule: MatchRule
    ):
        self._ids = ids
        self._items = items
        self._rule = rule

    @cached_property
    def _index(self) -> PassageIndex:
        return PassageIndex(self._items, self._rule)

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        return [
            [(self._ids[item], *place) for item, *place in found]
            for found in self._index.search(texts)
        ]
