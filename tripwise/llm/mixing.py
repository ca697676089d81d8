"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Blocks are allocated one at a time to the source with the highest quotient,
``target / (2 * allocated_blocks + 1)``, and fill the shards in that order. Each shard therefore gets an
integer quota from each source, and every prefix of the shards is itself a proportional mix.

Each source's documents are shuffled using the seed. The shards consume their block quotas from that
sequence in order, wrapping around when it is exhausted. Because the selected blocks are contiguous,
the overall mix truncates at most one document per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    row_number,
    sequence,
    size,
    try_divide,
)

from tripwise.functions.draws import shuffle_key
from tripwise.llm.documents import as_documents, select_documents
from tripwise.llm.text import split_on_whitespace
from tripwise.operators.joins import salted_join
from tripwise.operators.ordering import with_running_total
from tripwise.sources.storage import materialize

_BLOCKS_IN_SMALLEST_TARGET = 1000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    Attributes:
        documents: One row per input row with ``doc_id``, ``key``, ``source``, ``size`` in words, ``source_size``,
            the source's ``target`` and ``taken``: the number of words sampled from it, including repeats.
            The remaining columns locate the document in its source's block sequence.
        quotas: One row per shard and source with a positive target, giving ``first_block`` and ``n_blocks``.
            Each block has ``block_words`` words.
    """

    documents: DataFrame
    quotas: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document segments that each shard reads.

        The columns are ``shard``, ``doc_id``, ``key``, ``epoch``, ``first_word`` and ``n_words``.
        """

        def explode_bins(start_col: str, end_col: str) -> Column:
            return explode(
                expr(
                    f"sequence({start_col} div cell_words, ({end_col} - 1) div cell_words)"
                )
            )

        start = col("epoch") * col("source_size") + col("offset")
        doc_ranges = (
            self.documents.filter("taken > 0")
            .withColumn("epoch", explode(expr("sequence(0, (taken - 1) div size)")))
            .withColumns({"start": start, "stop": start + col("size")})
            .withColumn("cell", explode_bins("start", "stop"))
        )
        shard_ranges = (
            self.quotas.filter("n_blocks > 0")
            .withColumn("low", col("first_block") * col("block_words"))
            .withColumn("high", col("low") + col("n_blocks") * col("block_words"))
            .select(
                "source_no",
                "shard",
                "low",
                "high",
                explode_bins("low", "high").alias("cell"),
            )
        )
        overlaps = doc_ranges.join(shard_ranges, ["source_no", "cell"]).withColumn(
            "first", greatest("start", "low")
        )
        return overlaps.filter(
            "first < least(stop, high) AND first div cell_words = cell"
        ).select(
            "shard",
            "doc_id",
            "key",
            "epoch",
            (col("first") - col("start")).alias("first_word"),
            (least("stop", "high") - col("first")).alias("n_words"),
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of a document. A partial copy counts if at least half is sampled."""
        copies = F.sum(F.round(col("taken") / col("size"))).alias("copies")
        return select_documents(
            docs,
            self.documents.filter("taken > 0").groupBy("key").agg(copies),
            "source",
        )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a weight expression for ``plan_mix`` that assigns ``weights`` to the sources round-robin."""
    return get(lit(list(weights)), col("source_no") % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 3,
    n_shards: int = 40,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Compute how many words to sample from each document. Only counts are shuffled, never text.

    A null source is treated as a separate source. Null or empty text has size 0 and is never sampled.
    Duplicate rows and rows with a null id are all counted. Empty input produces an empty mix.

    Args:
        docs: Documents with a ``source`` column.
        weight: A source's weight, as an expression over ``source``, ``source_size`` and ``source_no``
            (a zero-based index in code point order, nulls last). Null and negative weights are treated as 0.
        total_share: The size of the mix as a fraction of the total word count.
        max_epochs: The maximum number of times a word can be sampled. A capped source's shortfall is
            redistributed to the other sources.
        n_shards: The number of shards to allocate quotas to.
        block_words: The block size in words. It is capped at a thousandth of the smallest target, so
            that whole blocks can closely approximate every target.
        seed: The random seed for block selection.
    """
    if min(max_epochs, n_shards, block_words) < 1 or total_share < 0:
        raise ValueError(
            "max_epochs, n_shards and block_words must be positive, and total_share not negative."
        )
    word_count = size(split_on_whitespace(col("text"))).cast("bigint")
    doc_sizes = materialize(
        as_documents(docs, "source").select(
            "doc_id", "key", "source", word_count.alias("size")
        )
    )
    sources = materialize(
        _compute_source_targets(
            doc_sizes, weight, total_share, max_epochs, n_shards, block_words
        )
    )
    quotas = apportion_sainte_lague(sources, n_shards).join(
        sources.select("source_no", "source", "block_words", "cell_words"), "source_no"
    )
    allocations = quotas.groupBy("source_no").agg(
        F.sum(col("n_blocks") * col("block_words")).alias("granted")
    )

    sort_keys = col("source").asc_nulls_last(), shuffle_key("mix", seed, "key"), "key"
    doc_offsets = salted_join(
        with_running_total(doc_sizes, "size", *sort_keys),
        sources.join(allocations, "source_no", "left").fillna({"granted": 0}),
        ["source"],
        size="n_documents",
        spread_by="running_total",
    ).withColumn("offset", col("running_total") - col("size") - col("source_start"))
    n_sampled = sum(
        greatest(
            lit(0),
            least("size", col("granted") - epoch * col("source_size") - col("offset")),
        )
        for epoch in range(max_epochs)
    )
    doc_cols = "doc_id", "key", "source", "size", "source_size", "target"
    return MixPlan(
        doc_offsets.select(
            *doc_cols, n_sampled.alias("taken"), "source_no", "offset", "cell_words"
        ),
        quotas,
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    total_share: float,
    max_epochs: int,
    n_shards: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its target size in words (``target``) and in blocks (``claim``)."""
    source_window = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn("source_no", row_number().over(source_window) - 1)
        .withColumn(
            "source_start",
            F.sum("source_size").over(source_window) - col("source_size"),
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", max_epochs * col("source_size"))
    )
    # Water-filling: sources reach their caps in this order. Treating any prefix as capped gives a lower bound
    # on the true level (remaining words per unit of weight), and the bound is exact for the correct prefix.
    by_cap = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source_no")
    budget = total_share * F.sum("source_size").over(_all_sources_window()) - (
        F.sum("cap").over(by_cap) - col("cap")
    )
    level = try_divide(
        budget, F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    )
    target = least(
        "cap",
        coalesce(F.max("level").over(_all_sources_window()) * col("weight"), lit(0.0)),
    )
    max_block_words = floor(
        F.min(nullifzero("target")).over(_all_sources_window())
        / _BLOCKS_IN_SMALLEST_TARGET
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .withColumn(
            "block_words", greatest(lit(1), least(lit(block_words), max_block_words))
        )
        .withColumn("claim", col("target") / col("block_words"))
        .withColumn("cell_words", floor(col("target") / n_shards) + 1)
    )


def _all_sources_window() -> WindowSpec:
    """Return a window over all sources, ordered so that floating-point sums are deterministic."""
    return Window.orderBy("source_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def apportion_sainte_lague(targets: DataFrame, n_shards: int) -> DataFrame:
    """Apportion ``round(sum(claim))`` blocks among the sources and split them into equal shards in allocation order.

    Args:
        targets: One row per ``source_no`` with ``claim``, its fractional target in blocks. No source gets
            more than ``ceil(claim)`` blocks. Tied quotients go to the lower ``source_no``.
        n_shards: The number of shards.

    Returns:
        ``first_block`` and ``n_blocks`` for each ``shard`` and ``source_no`` with a positive ``claim``.
    """
    total_target = F.sum("claim").over(_all_sources_window())
    shard_targets = (
        targets.filter("claim > 0")
        .select(
            "source_no",
            "claim",
            (col("claim") / total_target).alias("share"),
            F.round(total_target).cast("bigint").alias("all_blocks"),
            count("*").over(_all_sources_window()).alias("n_sources"),
        )
        .withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
        .withColumn("house", expr(f"all_blocks * (shard + 1) div {n_shards}"))
    )
    # Rounding changes the cumulative block count (`house`) by less than one block per source. All but a few
    # blocks per source are therefore guaranteed, and only those few need ranking, regardless of the mix size.
    min_blocks = greatest(
        lit(0), floor(col("share") * (col("house") - col("n_sources")))
    )
    max_blocks = ceil(least("claim", col("share") * (col("house") + col("n_sources"))))
    shard_window = Window.partitionBy("shard")
    quotient = col("claim") / (2 * col("block_no") - 1)
    candidates = (
        shard_targets.withColumn("sure", min_blocks)
        .withColumn("open", col("house") - F.sum("sure").over(shard_window))
        .withColumn("block_no", explode(sequence(col("sure") + 1, max_blocks)))
        .withColumn(
            "won",
            row_number().over(shard_window.orderBy(quotient.desc(), "source_no"))
            <= col("open"),
        )
    )
    totals = candidates.groupBy("shard", "source_no").agg(
        (F.max("sure") + count_if("won")).alias("blocks")
    )
    start = lag("blocks", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return totals.select(
        "shard",
        "source_no",
        start.alias("first_block"),
        (col("blocks") - start).alias("n_blocks"),
    )
