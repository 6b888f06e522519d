"""Mix corpus sources to target weights by sampling fixed-size token blocks.

1. The token budget is allocated by weight. A source that would exceed its repeat limit is capped,
   and the excess is redistributed.
2. Blocks go to sources by highest Sainte-Laguë quotient, target / (2 x blocks held + 1). Each
   shard gets the next equal share of them, so every shard and prefix of shards matches the mix.
3. Each source's documents form a ring (a circular sequence) in seeded random order. Its quotas
   are filled with consecutive blocks from a seeded start, so no document repeats until all have
   been sampled.

Tokens are delimited by ASCII whitespace. Only native Spark expressions are used, no task holds an
entire source, and the result is independent of input order and cluster configuration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import WORD_PATTERN, doc_id, with_cumulative_offsets
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize, release


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0 for unlisted sources."""
    cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[source_index % len(weights)]


@dataclass(frozen=True)
class DataMixture:
    """Configuration for sampling a weighted mixture of sources.

    ``weight`` is an expression over ``source``, and ``budget`` is a multiple of the corpus size.

    A null source is treated as a separate source. Null or empty texts have no tokens and are never
    sampled. Rows with null IDs and duplicate rows are ordinary documents, quotient ties go to the
    source that sorts first, and empty input produces empty output.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: int = 2
    block_tokens: int = 64
    shards: int = 16
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``
        and ``pieces``. Each piece is a token span with its assigned shard, and ``taken`` is their
        total token count. Each source's sampled tokens are within half a block of its ``target``,
        regardless of document length.
        """
        plan = self._place(docs)
        return plan.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row of ``docs`` as often as the plan samples it.

        Texts are never split. Partially sampled documents, at most two per source, are rounded to
        a whole number of copies.

        Each source's ring consists of a few runs of documents with the same copy count. Rows look
        up their run map-side, which avoids sorting the texts. Only duplicate rows on a boundary
        between two runs need a shuffle, to divide them between those runs.
        """
        start = self._ring_start()
        offset = col("offset")
        plan = self._place(docs).filter("size > 0")
        copy_counts = plan.select(
            "source_key",
            "draw",
            array(offset >= start, offset + col("size") > start).alias("past_start"),
            F.round(col("taken") / col("size")).cast("int").alias("copies"),
        )
        copy_counts = materialize(copy_counts, "copies")
        runs = materialize(_runs(copy_counts), "runs")
        keyed = docs.select(struct("*").alias("row"), *self._seat())
        rows = _with_copy_choices(
            keyed.filter(col("row.text").rlike(WORD_PATTERN)), runs, copy_counts
        )
        mixed = rows.filter("size(choices) = 1").select(
            "row", col("choices")[0].alias("copies")
        )
        boundary_counts = materialize(
            _rank_boundary_rows(_with_copy_choices(copy_counts, runs, copy_counts)),
            "borders",
        )
        if not boundary_counts.isEmpty():
            boundary_rows = _rank_boundary_rows(rows).join(
                boundary_counts, ["source_key", "draw", "turn"]
            )
            mixed = mixed.union(boundary_rows.select("row", "copies"))
        release(copy_counts)
        return mixed.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add the ``target`` token count, given one row per ``source`` with its ``source_size``.

        Uses water-filling: sources reach their caps in order of cap / weight. Each prefix of that
        order gives a candidate level, the tokens per unit weight left for the remaining sources.
        The highest candidate is the true level.
        """
        weight = col("weight")
        cap = self.max_repeats * col("source_size")
        cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
        full_window = cap_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def sum_preceding(value: Column) -> Column:
            return (
                F.sum(value).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
                - value
            )

        remaining = self.budget * F.sum("source_size").over(
            full_window
        ) - sum_preceding(cap)
        level = when(
            weight > 0,
            try_divide(
                remaining, F.sum(weight).over(full_window) - sum_preceding(weight)
            ),
        )
        allocation = coalesce(weight * F.max("level").over(full_window), lit(0.0))
        return (
            sources.withColumn("weight", greatest(self.weight.cast("double"), lit(0.0)))
            .withColumn("level", level)
            .select(*sources.columns, least(allocation, cap).alias("target"))
        )

    def quotas(self, targets: DataFrame) -> DataFrame:
        """Return the cumulative ``blocks`` allocated to each ``source_key`` through each ``shard``.

        With n sources, one with fraction p of the total target gets between p(h - n/2) and
        p(h + n/2), rounded, of the first h blocks. Only the quotients in that range need to be
        generated and ranked, regardless of the total block count.
        """
        full_window = Window.partitionBy()
        target = col("target")
        totals = targets.select(
            "source_key",
            "target",
            coalesce(
                try_divide(target, F.sum(target).over(full_window)), lit(0.0)
            ).alias("share"),
            (count("*").over(full_window) / 2 + 1).alias("slack"),
            F.sum(floor(target / self.block_tokens + 0.5))
            .over(full_window)
            .alias("all_blocks"),
        )
        cumulative_blocks = expr(f"all_blocks * (shard + 1) div {self.shards}")

        def quota_bound(sign: int) -> Column:
            quota = col("share") * (cumulative_blocks + sign * col("slack"))
            return greatest(floor(quota + 0.5), lit(0))

        candidates = (
            totals.withColumn("shard", explode(sequence(lit(0), lit(self.shards - 1))))
            .withColumn("certain", quota_bound(-1))
            .withColumn("held", explode(sequence("certain", quota_bound(1))))
        )
        shard_window = Window.partitionBy("shard")
        quotient_window = shard_window.orderBy(
            desc(target / (2 * col("held") + 1)), "source_key"
        )
        guaranteed_blocks = F.sum(
            when(col("held") == col("certain"), col("held"))
        ).over(shard_window)
        return (
            candidates.withColumn(
                "wins",
                F.row_number().over(quotient_window)
                <= cumulative_blocks - guaranteed_blocks,
            )
            .groupBy("source_key", "shard")
            .agg((F.min("certain") + count_if("wins")).alias("blocks"))
        )

    def _seat(self) -> tuple[Column, Column]:
        """Return the non-null grouping key ``source_key`` and the seeded sort key ``draw``."""
        prefixed_source = concat(lit("0"), col("source").cast("string"))
        sort_key = xxhash64(lit(self.seed), doc_id(), "text")
        return coalesce(prefixed_source, lit("1")).alias("source_key"), sort_key.alias(
            "draw"
        )

    def _place(self, docs: DataFrame) -> DataFrame:
        """Compute each row's keys, source totals, ``pieces`` and ``taken``, omitting the text."""
        size = (
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size")
        )
        source = col("source").cast("string").alias("source")
        sizes = materialize(docs.select(doc_id(), source, size, *self._seat()), "sizes")
        sources = sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = materialize(self.targets(sources).drop("source"), "targets")
        end_offsets = sort_array(collect_list(col("blocks") * self.block_tokens))
        shard_ends = (
            self.quotas(targets).groupBy("source_key").agg(end_offsets.alias("ends"))
        )
        quotas = materialize(targets.join(shard_ends, "source_key"), "quotas")
        doc_offsets = with_cumulative_offsets(
            sizes, "source_key", ["draw", "doc_id"], col("size")
        )
        pieces = join_lookup(doc_offsets, quotas, ["source_key"]).withColumn(
            "pieces", self._pieces()
        )
        sampled_tokens = aggregate(
            col("pieces.tokens"), lit(0).cast("long"), lambda acc, x: acc + x
        )
        return pieces.withColumn("taken", sampled_tokens)

    def _ring_start(self) -> Column:
        """Return the token offset of the seeded start block in the source's ring."""
        num_blocks = ceil(greatest("source_size", lit(1)) / self.block_tokens)
        return (
            pmod(xxhash64(lit(self.seed), "source_key"), num_blocks) * self.block_tokens
        )

    def _pieces(self) -> Column:
        """Intersect the document's token span with each shard's range, for each source epoch."""
        ring_size = greatest("source_size", lit(1))
        position = pmod(col("offset") - self._ring_start(), ring_size)
        doc_starts = array(
            *(position + epoch * ring_size for epoch in range(-1, self.max_repeats))
        )

        def find_overlaps(start: Column) -> Column:
            def build_piece(end: Column, shard: Column) -> Column:
                low = greatest(start, get("ends", shard - 1), lit(0))
                high = least(start + col("size"), end, self.max_repeats * ring_size)
                first = (low - start).alias("first_token")
                tokens = (high - low).alias("tokens")
                return struct(shard.alias("shard"), first, tokens)

            return F.filter(
                transform("ends", build_piece), lambda piece: piece["tokens"] > 0
            )

        return flatten(transform(doc_starts, find_overlaps))


def _runs(copy_counts: DataFrame) -> DataFrame:
    """Collect each source's ``runs``: ranges of ``draw`` with the same number of ``copies``.

    The count changes only where the source's sampled range starts and ends, so there are at most
    five runs.
    """
    bounds = F.min("draw").alias("first"), F.max("draw").alias("last")
    runs = copy_counts.groupBy("source_key", "past_start", "copies").agg(*bounds)
    run_list = collect_list(struct("first", "last", "copies"))
    return runs.groupBy("source_key").agg(run_list.alias("runs"))


def _with_copy_choices(
    df: DataFrame, runs: DataFrame, hot_keys_in: DataFrame
) -> DataFrame:
    """Add ``choices``, the copy counts of all runs that contain the row's ``draw``."""
    matching_runs = F.filter(
        "runs", lambda run: col("draw").between(run["first"], run["last"])
    )
    joined = join_lookup(df, runs, ["source_key"], hot_keys_in=hot_keys_in)
    return joined.withColumn("choices", matching_runs["copies"]).drop("runs")


def _rank_boundary_rows(df: DataFrame) -> DataFrame:
    """Keep rows with multiple ``choices`` and add ``turn``, a row number per source and draw."""
    row_number = F.row_number().over(
        Window.partitionBy("source_key", "draw").orderBy("draw")
    )
    return (
        df.filter(F.size("choices") > 1).drop("choices").withColumn("turn", row_number)
    )
