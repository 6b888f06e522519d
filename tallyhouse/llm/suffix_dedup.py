"""Remove substrings that already appear in an earlier document, using suffix arrays.

The full suffix array is never built on a single node. Texts are parsed into phrases (see
``prefix_free``), and phrases ending in the same trigger are processed by the same task:

1. Count triggers. A phrase whose trigger occurs only once in the corpus shares no substring with
   any other phrase, so it is neither sorted nor shuffled.
2. Reduce each task's remaining phrases to a dictionary. Duplicates within a block are resolved
   locally, so even a passage found in a third of all documents is shuffled only once per shelf.
3. Sort the suffixes of each task's part of the dictionary and the parse, and combine them into
   corpus suffix order. Equal substrings are then adjacent; only the earliest document keeps them.
4. Join the duplicate spans back to their documents and remove them.

Texts are shuffled once into small groups, identified by the ``shelf`` column, and stored bucketed
by shelf. After that, only triggers and spans are shuffled to the matching shelf. Long texts are
segmented to bound shelf size, and a full copy is stored separately for span removal.

Hashes are only used to route phrases; substring equality is checked on the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mark_run_starts,
    iter_text_blocks,
)
from tallyhouse.llm.corpus import doc_id, text_as_bytes
from tallyhouse.llm.prefix_free import (
    MAX_DEPTH,
    MIN_DEPTH,
    PrefixFreeParser,
    Phrases,
    factorize_rows,
    decode_extents,
    rows_as_binary,
    hash_windows,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import session_settings, get_shuffle_partitions
from tallyhouse.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize, release
from tallyhouse.sources.warehouse import Buckets, TableSpec, Warehouse

Batches = Iterator[pa.RecordBatch]
# ``row_id`` identifies a text. It is negative for long texts, which have one row per segment.
TEXTS = TableSpec(
    "texts",
    "shelf long, row_id long, doc_id long, offset long, text binary",
    buckets=Buckets(("shelf",)),
)
# Each task reads one bucket, one shelf at a time. Shelves are hashed to buckets, so several per
# bucket are needed to avoid skew.
SHELF_BYTES = 1 << 20
SHELVES_PER_BUCKET = 8
SPAN_SCHEMA = "shelf long, row_id long, start long, stop long"
# A row is either a known duplicate span or a dictionary entry with its positions in one document.
ENTRY_SCHEMA = f"{SPAN_SCHEMA}, doc_id long, crowded boolean, context binary, positions array<long>"
CUT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
TRIGGER_COUNT = np.dtype([("trigger", "<i8"), ("shelf", "<i8"), ("n", "<i4")])
# Approximate amount of text per slot (a hash partition of the trigger counts).
SLOT_BYTES = 8 << 20
BATCHES_PER_SUM = 32


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    skew_threshold: int = 20_000,
    segment_bytes: int = 1 << 18,
    passes: int = 2,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` inclusive, ``stop``
    exclusive) and the ``kept`` bytes for each row. ``kept`` is binary because a span can end
    mid-character. Substrings never cross document boundaries and are matched against the original
    input. Repeats within a single document are preserved.

    Null text is treated as empty, and empty input returns an empty result. Rows with the same ID
    are not deduplicated against each other, and rows with a null ID are excluded from matching.

    The remaining parameters bound memory and disk usage without affecting the result. Long texts
    are parsed in overlapping segments of ``segment_bytes``. Phrases of hot triggers, which occur
    more than ``skew_threshold`` times, are partitioned by individual substring. Suffixes are sorted
    in ``passes`` passes, each over a subset of the triggers, because a phrase with its context is
    five times the size of the text it covers.
    """
    if not MIN_DEPTH <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between {MIN_DEPTH} and {MAX_DEPTH}")
    parser = PrefixFreeParser(min_bytes)
    texts = docs.select(doc_id(), text_as_bytes().alias("text"))
    length = F.length("text")
    is_long = length >= segment_bytes + min_bytes
    size, num_long = texts.agg(
        coalesce(F.sum(length), lit(0)), count_if(is_long)
    ).first()
    long_texts = texts.filter(is_long) if num_long else texts.limit(0)
    long_texts = long_texts.withColumn("row_id", -1 - monotonically_increasing_id())
    long_texts = materialize(long_texts, "long-texts")
    bucketed = _shelve(
        texts.filter(~is_long),
        _split_into_segments(long_texts, min_bytes, segment_bytes),
        size,
    )
    segments = _sort_deterministically(
        bucketed.filter(col("doc_id").isNotNull() & (length >= min_bytes))
    )

    triggers = _find_repeated_triggers(segments, size, parser)
    repeated = materialize(triggers, "triggers", free_shuffles=True)
    hot_triggers = materialize(
        repeated.filter(col("total") > skew_threshold).drop("shelf"), "crowded"
    )
    subsets = (
        repeated.filter(pmod("trigger", lit(passes)) == n) for n in range(passes)
    )
    spans = [
        materialize(
            _find_duplicate_spans(segments, subset, hot_triggers, parser),
            "spans",
            free_shuffles=True,
        )
        for subset in subsets
    ]
    release(repeated, hot_triggers)
    return _remove_spans(bucketed, long_texts, reduce(DataFrame.union, spans))


def _shelve(short_texts: DataFrame, segments: DataFrame, size: int) -> DataFrame:
    """Write both inputs (about ``size`` bytes total) to ``TEXTS`` and return the bucketed table."""
    spark = segments.sparkSession
    unsegmented = short_texts.withColumn("offset", lit(0))
    texts = unsegmented.unionByName(segments, allowMissingColumns=True)
    cores = spark.sparkContext.defaultParallelism
    n_shelves = max(math.ceil(size / SHELF_BYTES), SHELVES_PER_BUCKET * cores)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(n_shelves // SHELVES_PER_BUCKET, max_buckets)
    # Salt with the partition ID to spread out exact duplicate rows.
    shelf = pmod(
        xxhash64(spark_partition_id(), "doc_id", "offset", "text"), lit(n_shelves)
    )
    partitioned = texts.withColumn("shelf", shelf).repartition(n_buckets, "shelf")
    numbered = partitioned.withColumn(
        "row_id", coalesce("row_id", monotonically_increasing_id())
    )
    table = Warehouse.scratch(spark).table(TEXTS)
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        table.draft(numbered, buckets=n_buckets).publish()
    return table.read()


def _split_into_segments(texts: DataFrame, depth: int, step: int) -> DataFrame:
    """Split texts so each substring of ``depth`` bytes falls in exactly one segment."""
    starts = sequence(lit(0), F.length("text") - depth, lit(step))
    segments = transform(
        starts, lambda start: substring("text", start + 1, step + depth - 1)
    )
    numbered = texts.select(
        "row_id", "doc_id", posexplode(segments).alias("number", "text")
    )
    return numbered.withColumn("offset", col("number").cast("long") * step).drop(
        "number"
    )


def _sort_deterministically(segments: DataFrame) -> DataFrame:
    """Sort so a retried task forms the same blocks, since its shuffle output depends on them."""
    return segments.sortWithinPartitions("shelf", "row_id", "offset")


def _find_repeated_triggers(
    segments: DataFrame, size: int, parser: PrefixFreeParser
) -> DataFrame:
    """Return each shelf's triggers that repeat in the corpus; one row of each has its ``total``."""
    slots = max(size // SLOT_BYTES, 4 * get_shuffle_partitions(segments.sparkSession))
    counts = segments.mapInArrow(
        partial(_count_triggers, parser, slots), "slot long, counts binary"
    )
    return counts.groupBy("slot").applyInArrow(
        _sum_slot_counts, "shelf long, trigger long, total long"
    )


def _find_duplicate_spans(
    segments: DataFrame,
    repeated: DataFrame,
    crowded: DataFrame,
    parser: PrefixFreeParser,
) -> DataFrame:
    """Find duplicate spans for the ``repeated`` triggers; ``crowded`` lists the hot triggers."""
    candidates = join_lookup(
        repeated.drop("total"), crowded, ["trigger"], "left"
    ).select("shelf", "trigger", col("total").isNotNull().alias("crowded"))
    trigger = substring("context", parser.reach + 1, parser.window)
    shuffle_key = xxhash64(when(col("crowded"), col("context")).otherwise(trigger))
    shuffle_key = when(isnull("context"), xxhash64("shelf", "row_id")).otherwise(
        shuffle_key
    )
    return (
        segments.groupBy("shelf")
        .cogroup(candidates.groupBy("shelf"))
        .applyInArrow(partial(_build_bucket_entries, parser), ENTRY_SCHEMA)
        .repartition(shuffle_key)
        .withColumn("route", shuffle_key)
        .sortWithinPartitions("route")
        .mapInArrow(partial(_iter_duplicate_spans, parser), SPAN_SCHEMA)
    )


def _remove_spans(
    bucketed: DataFrame, long_texts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Remove spans from short texts by shelf, and from long texts after a per-shelf span merge."""
    is_long = col("row_id") < 0
    merged = (
        spans.filter(is_long)
        .groupBy("shelf")
        .applyInArrow(_merge_bucket_spans, SPAN_SCHEMA)
    )

    def remove_by_key(texts: DataFrame, text_spans: DataFrame, key: str) -> DataFrame:
        groups = texts.groupBy(key).cogroup(text_spans.groupBy(key))
        return groups.applyInArrow(_remove_bucket_spans, CUT_SCHEMA)

    short_results = remove_by_key(
        bucketed.filter(~is_long), spans.filter(~is_long), "shelf"
    )
    return short_results.union(remove_by_key(long_texts, merged, "row_id"))


def _count_triggers(parser: PrefixFreeParser, slots: int, batches: Batches) -> Batches:
    """Yield one ``TRIGGER_COUNT`` per trigger and shelf in each block, packed by slot.

    A trigger's first record in a block holds the block's count and goes to the trigger's own slot.
    The rest are known repeats, so they get a count of 0 and are salted to avoid hot-trigger skew.
    """
    for block in iter_text_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        phrases = parser.parse(data, offsets)
        triggers = hash_windows(data, phrases.position, parser.window)
        codes = pa.array(triggers).dictionary_encode().indices.to_numpy()
        shelf = block["shelf"].to_numpy()[phrases.owner]
        rows = np.flatnonzero(_is_first_occurrence(shelf << 32 | codes))
        counts = np.empty(len(rows), TRIGGER_COUNT)
        counts["trigger"] = triggers[rows]
        counts["shelf"] = shelf[rows]
        counts["n"] = np.bincount(codes)[codes[rows]] * _is_first_occurrence(
            codes[rows]
        )

        slot = (
            hash_columns(counts["trigger"], counts["shelf"] * (counts["n"] == 0)) >> 1
        ) % slots
        order = np.argsort(slot.astype(np.min_scalar_type(slots)), kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(slot[order]))
        byte_offsets = np.append(run_starts, len(order)) * TRIGGER_COUNT.itemsize
        packed = to_binary_array(counts.take(order).view(np.uint8), byte_offsets)
        yield pa.record_batch(
            {"slot": slot[order[run_starts]].view(np.int64), "counts": packed}
        )


def _sum_slot_counts(batches: Batches) -> Batches:
    """Aggregate one slot's counts and yield the rows for repeated triggers.

    Only the first count of each trigger is buffered to accumulate its total. The rest are streamed
    through, so memory doesn't grow with the number of blocks containing a trigger.
    """
    totals = np.empty(0, TRIGGER_COUNT)
    incoming = (
        flatten_bytes(batch["counts"])[0].view(TRIGGER_COUNT) for batch in batches
    )
    while chunk := list(islice(incoming, BATCHES_PER_SUM)):
        counts = np.concatenate([totals, *chunk])
        codes = (
            pa.array(counts["trigger"].copy()).dictionary_encode().indices.to_numpy()
        )
        sums = np.bincount(codes, counts["n"]).clip(max=np.iinfo(np.int32).max)
        has_count = counts["n"] > 0
        is_buffered = has_count & _is_first_occurrence(np.where(has_count, codes, -1))
        totals = counts[is_buffered]
        totals["n"] = sums[codes[is_buffered]]
        counts["n"] = 0
        yield _build_trigger_batch(counts, ~is_buffered)
    yield _build_trigger_batch(totals, totals["n"] > 1)


def _build_trigger_batch(counts: np.ndarray, mask: np.ndarray) -> pa.RecordBatch:
    columns = [
        counts[name][mask].astype(np.int64) for name in ("shelf", "trigger", "n")
    ]
    return pa.record_batch(columns, ["shelf", "trigger", "total"])


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return mark_run_starts(np.maximum.accumulate(codes))


def _build_bucket_entries(
    parser: PrefixFreeParser, segments: pa.Table, wanted: pa.Table
) -> pa.Table:
    return pa.Table.from_batches(
        _iter_dictionary_entries(parser, segments.to_batches(), wanted)
    )


def _iter_dictionary_entries(
    parser: PrefixFreeParser, batches: Batches, wanted: pa.Table
) -> Batches:
    for block in iter_text_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        phrases, is_hot = _select_candidate_phrases(parser, wanted, data, offsets)
        contexts = parser.contexts(data, phrases)
        row_idx = phrases.owner
        position = (
            phrases.position + (block["offset"].to_numpy() - offsets[:-1])[row_idx]
        )
        entry_codes, _ = factorize_rows(contexts)
        ids = block["doc_id"].to_numpy()[row_idx]
        is_dup = _has_smaller_id_in_group(entry_codes, ids)

        start = position - phrases.lead
        stop = position + phrases.tail
        dup_row_idx, start, stop = _merge_spans(
            row_idx[is_dup], start[is_dup], stop[is_dup]
        )
        yield _build_entry_batch(block, dup_row_idx, start=start, stop=stop)

        retained = np.flatnonzero(~is_dup)
        retained = retained[np.argsort(entry_codes[retained], kind="stable")]
        run_starts = np.flatnonzero(
            mark_run_starts(entry_codes[retained], row_idx[retained])
        )
        yield _build_entry_batch(
            block,
            row_idx[retained[run_starts]],
            doc_id=ids[retained[run_starts]],
            crowded=is_hot[retained[run_starts]],
            context=rows_as_binary(contexts[retained[run_starts]]),
            positions=to_list_array(
                position[retained], np.append(run_starts, len(retained))
            ),
        )


def _select_candidate_phrases(
    parser: PrefixFreeParser, wanted: pa.Table, data: np.ndarray, offsets: np.ndarray
) -> tuple[Phrases, np.ndarray]:
    """Return phrases with repeated triggers, and a mask of substrings split from hot phrases."""
    phrases = parser.parse(data, offsets)
    triggers = hash_windows(data, phrases.position, parser.window)
    is_regular, is_hot = (
        pc.is_in(triggers, wanted["trigger"].filter(mask)).to_numpy(False)
        for mask in (pc.invert(wanted["crowded"]), wanted["crowded"])
    )
    substrings = parser.single_strings(phrases.take(is_hot))
    candidates = Phrases(
        *map(np.concatenate, zip(phrases.take(is_regular), substrings, strict=True))
    )
    return candidates, np.arange(len(candidates.owner)) >= is_regular.sum()


def _iter_duplicate_spans(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Yield duplicate spans from dictionary entries sorted by shuffle key (``route``)."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["context"].is_null()).select(range(4))
        entries = pa.concat_batches(
            [*carryover, batch.filter(batch["context"].is_valid())]
        )
        if not len(entries):
            continue
        shuffle_keys = entries["route"].to_numpy()
        ids = entries["doc_id"].to_numpy()
        contexts = flatten_bytes(entries["context"])[0].reshape(len(entries), -1)
        is_dup = _has_smaller_id_in_group(factorize_rows(contexts)[0], ids)
        leads, tails = decode_extents(contexts[is_dup])
        yield _expand_entry_spans(entries, np.flatnonzero(is_dup), -leads, tails)

        retained = np.flatnonzero(~is_dup)
        group = np.cumsum(mark_run_starts(shuffle_keys[retained]))
        candidates = retained[np.bincount(group)[group] > 1]
        if len(candidates):
            row, lookback, is_new = parser.suffix_order(contexts[candidates])
            drop = _has_smaller_id_in_group(np.cumsum(is_new) - 1, ids[candidates[row]])
            spans = _merge_spans(
                candidates[row[drop]], -lookback[drop], parser.depth - lookback[drop]
            )
            yield _expand_entry_spans(entries, *spans)
        # Entries for the last shuffle key may continue in the next batch.
        carryover = [entries.filter(~is_dup & (shuffle_keys == shuffle_keys[-1]))]


def _expand_entry_spans(
    entries: pa.RecordBatch, row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Convert trigger-relative spans to absolute spans at every position of each entry."""
    span_idx, positions = _unnest(entries["positions"].take(row))
    offsets = positions.to_numpy()
    row, start, stop = _merge_spans(
        row[span_idx], offsets + start[span_idx], offsets + stop[span_idx]
    )
    return _build_entry_batch(entries, row, start=start, stop=stop).select(range(4))


def _merge_bucket_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent ``spans`` for each text in one shelf."""
    row_ids, row_idx = np.unique(spans["row_id"], return_inverse=True)
    row_idx, start, stop = _merge_spans(
        row_idx, spans["start"].to_numpy(), spans["stop"].to_numpy()
    )
    return pa.table(
        [spans["shelf"][: len(row_idx)], row_ids[row_idx], start, stop],
        spans.column_names,
    )


def _remove_bucket_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove ``spans`` from the ``texts`` of one shelf, or from a single long text."""
    data, offsets = flatten_bytes(texts["text"].combine_chunks())
    row_idx = pc.index_in(spans["row_id"], texts["row_id"]).to_numpy()
    row_idx, start, stop = _merge_spans(
        row_idx, spans["start"].to_numpy(), spans["stop"].to_numpy()
    )
    boundaries = (np.column_stack([start, stop]) + offsets[row_idx, None]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    merged = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
    kept_offsets = offsets - lengths_to_offsets(stop - start)[span_offsets]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(merged, span_offsets),
            "kept": to_binary_array(data[is_kept], kept_offsets),
        }
    )


def _has_smaller_id_in_group(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose ID exceeds the minimum in their densely numbered ``group``."""
    min_ids = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group, ids)
    return ids > min_ids[group]


def _merge_spans(row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """Merge each row's overlapping or adjacent spans and return them sorted by row and start."""
    base = row_idx.astype(np.int64) << 33
    order = np.argsort(base + start)
    base, start = base[order], start[order]
    max_stop = np.maximum.accumulate(base + stop[order])
    is_new = np.ones(len(order), bool)
    is_new[1:] = (base + start)[1:] > max_stop[:-1]
    return (
        row_idx[order[is_new]],
        start[is_new],
        max_stop[np.roll(is_new, -1)] - base[is_new],
    )


def _unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return (
        lengths_to_parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _build_entry_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build an ``ENTRY_SCHEMA`` batch for ``rows`` of ``source``; omitted columns are null."""
    dtypes = {
        "start": pa.int64(),
        "stop": pa.int64(),
        "doc_id": pa.int64(),
        "crowded": pa.bool_(),
    }
    dtypes |= {"context": pa.binary(), "positions": pa.list_(pa.int64())}
    key_columns = {name: source[name].take(rows) for name in ("shelf", "row_id")}
    nulls = {name: pa.nulls(len(rows), dtype) for name, dtype in dtypes.items()}
    return pa.record_batch(key_columns | nulls | columns)
