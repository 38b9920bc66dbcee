"""Infer each host's page template from equivalence classes of tokens.

Tokens generated by the same template fragment occur equally often on each page of a host, so they
share an occurrence vector (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages",
2003). A frequent class is valid if its tokens are consistently ordered and nested in one parent
class. The valid classes form the template, and the remaining text fills its slots.

Vectors are hashed in an aggregation and never materialized, so a host can have any number of pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.frames import save
from shoptally.llm.html_outline import OPEN, TEXT, Outline
from shoptally.llm.words import map_chunks
from shoptally.operators.joins import skew_aware_join

# Fraction of a class's pages that must agree on its order and nesting; a few may be malformed.
_MIN_AGREEMENT = 0.9

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*)"
_PLACEMENTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "vector": "int64",
        "parent": "int64",
        "order": "int64",
        "n": "int64",
    }
)


def with_host(pages_df: DataFrame) -> DataFrame:
    """Select `page_id`, `url`, `html` and `host`, defaulting the last two to empty strings."""
    return pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.coalesce(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
    )


def infer_templates(
    pages_df: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return one row per host that has a template, with `host` and its valid `classes`.

    A class must occur on at least `min_pages` pages and `min_share` of the host's pages. Duplicate
    pages count once, as do near-duplicates for `min_share`. This also caps the template size at
    the average number of tokens per page divided by `min_share`.

    Each class has a `vector` hash, an enclosing `parent` class and its `tokens`. `is_record` is
    true if, like a comment, it repeats and has multiple text fields or multiple optional elements.
    A token that opens a slot has the slot's average `chars` per page and how many are `fresh`:
    outside links, and unique to one page or to near-duplicates with the same article.
    """
    outlines_df = save(_parse_outlines(with_host(pages_df).filter("host != ''")))
    classes_df = save(_find_frequent_classes(outlines_df, min_pages, min_share))
    valid_df = classes_df.join(
        _infer_nesting(outlines_df, classes_df), ["host", "vector"]
    )
    return valid_df.groupBy("host").agg(
        F.collect_list(F.struct("vector", "parent", "is_record", "tokens")).alias(
            "classes"
        )
    )


def _parse_outlines(pages_df: DataFrame) -> DataFrame:
    """Return the `article` key, token `counts` and markup `sequence` of each distinct page.

    Text tokens are excluded from the sequence: they are leaves, already located by their path.
    """

    def count_tokens(outline: Outline) -> list[tuple]:
        text_stats = {
            b.token: (b.element.token, len(b.text), b.plain_chars)
            for b in outline.blocks
        }
        return [
            (token, kind, n, *text_stats.get(token, (None, 0, 0)))
            for (token, kind), n in Counter(outline.tokens).items()
        ]

    def parse_batch(batch: pa.RecordBatch) -> dict:
        outlines = [Outline(html) for html in batch["html"].to_pylist()]
        return {
            "host": batch["host"],
            "article": [_article_key(page) for page in outlines],
            "sequence": [
                [t for t, kind in page.tokens if kind != TEXT] for page in outlines
            ],
            "counts": [count_tokens(page) for page in outlines],
        }

    schema = (
        "host string, article long, sequence array<long>,"
        " counts array<struct<token: long, kind: byte, n: int, slot: long, chars: int, plain: int>>"
    )
    outlines_df = map_chunks(pages_df.select("host", "html"), parse_batch, schema)
    hashed_df = outlines_df.withColumn("page", F.xxhash64("sequence", "counts.token"))
    return hashed_df.dropDuplicates(["host", "page"])


def _article_key(outline: Outline) -> int:
    """Hash the first headings and the largest slot's longest text into a near-duplicate key."""
    boilerplate = set()
    for element in outline.elements[1:]:
        if element.furniture or element.parent.block in boilerplate:
            boilerplate.add(element)
    blocks = [
        b for b in outline.blocks if b.element not in boilerplate
    ] or outline.blocks
    chars_by_slot = Counter()
    for block in blocks:
        chars_by_slot[block.element.token] += block.plain_chars
    longest = max(
        ((chars_by_slot[b.element.token], b.plain_chars, b.token) for b in blocks),
        default=(0,),
    )
    headings = [
        block.token for block in blocks if block.element.name in ("h1", "h2", "h3")
    ]
    return hash((longest[-1], *headings[:2]))


def _find_frequent_classes(
    outlines_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens into classes by occurrence vector, excluding text-only groups."""
    host_counts_df = outlines_df.groupBy("host").count()
    article_counts_df = outlines_df.groupBy("host", "article").agg(
        F.count("*").alias("copies")
    )
    # If a host has only one article, it cannot be distinguished from the template.
    duplicates_df = skew_aware_join(
        article_counts_df.filter("copies > 1"), host_counts_df, ["host"]
    ).filter("copies < count")
    single_article_sql = "min(article) = max(article) AND 2 * count(*) > max(copies)"
    tokens_df = save(
        outlines_df.join(save(duplicates_df.drop("count")), ["host", "article"], "left")
        .select("host", "page", "article", "copies", F.inline("counts"))
        .groupBy("host", "token", "kind", "slot")
        .agg(
            F.count("*").alias("support"),
            F.expr("round(sum(1 / coalesce(copies, 1)), 4) AS n_articles"),
            F.expr("bit_xor(xxhash64(page, n)) AS vector"),
            F.expr("max(n) > 1 AS repeats"),
            F.expr("sum(bigint(n) * chars) AS chars"),
            F.expr(
                f"if(count(*) = 1 OR {single_article_sql}, sum(bigint(n) * plain), 0) AS fresh"
            ),
        )
    )
    slots_df = tokens_df.groupBy("host", F.col("slot").alias("token")).agg(
        F.sum("chars").alias("chars"), F.sum("fresh").alias("fresh")
    )
    # Every page starts with root token 0, so its counts are the host totals.
    totals_df = tokens_df.filter("token = 0").selectExpr(
        "host", "support AS count", "n_articles AS total"
    )
    candidates_df = tokens_df.filter(F.col("support") >= min_pages).drop(
        "chars", "fresh"
    )
    frequent_df = skew_aware_join(candidates_df, totals_df, ["host"]).filter(
        F.col("n_articles") >= min_share * F.col("total")
    )
    token_struct_sql = (
        "struct(token, kind, chars / support AS chars, fresh / support AS fresh)"
    )
    multiple_texts_sql = f"count_if(kind = {TEXT} OR chars > 0) > 1"
    optional_group_sql = f"count_if(kind = {OPEN}) > 1 AND bool_or(support < count)"
    return (
        frequent_df.join(slots_df, ["host", "token"], "left")
        .groupBy("host", "vector")
        .agg(
            F.expr(f"collect_list({token_struct_sql}) AS tokens"),
            F.expr(f"bool_or(kind = {OPEN}) AS has_markup"),
            F.expr(
                f"bool_or(repeats) AND ({multiple_texts_sql} OR {optional_group_sql}) AS is_record"
            ),
        )
        .filter("has_markup")
    )


def _infer_nesting(outlines_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return `host`, `vector` and `parent` for classes with a consistent order and parent."""

    def count_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            class_maps_by_host, counts = {}, Counter()
            for row, host in enumerate(batch["host"].to_pylist()):
                if host not in class_maps_by_host:
                    class_maps_by_host[host] = dict(batch["class_of"][row].as_py())
                sequence = batch["sequence"][row].values.to_numpy().tolist()
                placements = _compute_placements(sequence, class_maps_by_host[host])
                counts.update(
                    (host, vector, *placement)
                    for vector, placement in placements.items()
                )
            rows = [
                dict(zip(_PLACEMENTS_SCHEMA.names, (*key, n)))
                for key, n in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _PLACEMENTS_SCHEMA)

    markup_df = classes_df.select("host", "vector", F.inline("tokens")).filter(
        F.col("kind") != TEXT
    )
    class_by_token = F.expr(
        "map_from_entries(collect_list(struct(token, vector))) AS class_of"
    )
    class_maps_df = save(markup_df.groupBy("host").agg(class_by_token))
    pages_df = outlines_df.select("host", "sequence").join(class_maps_df, "host")
    return (
        pages_df.mapInArrow(
            count_placements,
            "host string, vector long, parent long, order long, n long",
        )
        .groupBy("host", "vector", "parent", "order")
        .agg(F.sum("n").alias("n"))
        .groupBy("host", "vector")
        .agg(
            F.max(F.struct("n", "order", "parent")).alias("usual"),
            F.sum("n").alias("n"),
        )
        .filter(f"usual.order IS NOT NULL AND usual.n >= {_MIN_AGREEMENT} * n")
        .select("host", "vector", "usual.parent")
    )


def _compute_placements(
    sequence: list[int], class_by_token: dict[int, int]
) -> dict[int, tuple]:
    """Return each class's parent and token order hash for one page, or nulls if inconsistent.

    A class occurrence stays open until all its tokens are seen. If it is still open when a token of
    an outer class appears, it overlaps that class instead of nesting in it, and is marked invalid.
    """
    class_sizes = Counter(class_by_token.values())
    invalid = (None, None)
    placements: dict[int, set[tuple]] = defaultdict(set)
    open_classes: dict[int, list[int]] = {}
    for token in sequence:
        if (vector := class_by_token.get(token)) is None:
            continue
        seen_tokens = open_classes.setdefault(vector, [])
        while next(reversed(open_classes)) != vector:
            placements[open_classes.popitem()[0]].add(invalid)
        seen_tokens.append(token)
        if len(seen_tokens) == class_sizes[vector]:
            del open_classes[vector]
            placements[vector].add(
                (next(reversed(open_classes), None), hash(tuple(seen_tokens)))
            )
    for vector in open_classes:
        placements[vector].add(invalid)
    return {
        vector: candidates.pop() if len(candidates) == 1 else invalid
        for vector, candidates in placements.items()
    }
