"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
digests of a text's distinct paragraphs. Each digest is inserted into three cells, and each cell
stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables
cancels their common paragraphs. Decoding recovers digests from pure cells (cells holding a single
digest) and removes them from their other cells, which exposes more pure cells. If this peeling
stalls, the tables are rebuilt at four times the size.

Everything is a per-row Spark expression, so there is no shuffle. Tables are stored sparsely, as
sorted arrays of their non-empty cells.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

NUM_HASHES = 3
# Cells per hash function in a stored fingerprint; enough to decode up to about 25 differences.
SKETCH_WIDTH = 16
GROWTH_BITS = 2
MAX_RETRIES = 20


def paragraph_digests(text: Column, separator: str = r"[\r\n]+") -> Column:
    """Hash the distinct, non-empty paragraphs of ``text`` with XXH64, treating null as empty."""
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(digests: Column) -> Column:
    """Serialize the IBLT of ``digests`` to a bounded-length string, empty if there are none."""
    fields = ("cell", "count", "digest", "check")
    cells = _sum_cells(_digests_to_cells(digests, 1, lit(SKETCH_WIDTH)))
    serialized = transform(
        cells, lambda cell: concat_ws(":", *(cell[name] for name in fields))
    )
    return array_join(serialized, ",")


def diff_fingerprints(left: Column, right: Column) -> Column:
    """Compare two stored fingerprints without the original texts.

    Returns a struct of the ``only_left`` and ``only_right`` digests and a ``complete`` flag that
    is true if the difference was fully decoded.
    """
    return _peel_cells(
        _sum_cells(concat(_parse_fingerprint(left, 1), _parse_fingerprint(right, -1))),
        lit(SKETCH_WIDTH),
    )


def reconcile(
    left: Column, right: Column, left_digests: Column, right_digests: Column
) -> Column:
    """Run ``diff_fingerprints``, rebuilding larger tables from the digests until fully decoded."""

    def retry(diff: Column, width: Column) -> Column:
        updates = concat(
            _digests_to_cells(left_digests, 1, width),
            _digests_to_cells(right_digests, -1, width),
        )
        return when(diff["complete"], diff).otherwise(
            _peel_cells(_sum_cells(updates), width)
        )

    widths = array(
        *(lit(SKETCH_WIDTH << GROWTH_BITS * n) for n in range(1, MAX_RETRIES + 1))
    )
    return aggregate(widths, diff_fingerprints(left, right), retry)


def compare_versions(df: DataFrame, base_col: str, other_cols: list[str]) -> DataFrame:
    """Compare the text column ``base_col`` with each text column in ``other_cols``.

    Returns the input ``row`` as a struct, the base ``fingerprint``, and a ``versions`` struct.
    For each other column, ``versions`` holds its ``fingerprint``, the digests of the ``removed``
    and ``added`` paragraphs, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    Null text is treated as empty, and two texts with no paragraphs have similarity 1. Paragraph
    order and repetition are ignored. Texts are never truncated, duplicate rows get identical
    results, and empty input produces empty output.
    """
    digest_cols = [f"digests_{n}" for n in range(len(other_cols) + 1)]
    fingerprint_cols = [f"fingerprint_{n}" for n in range(len(other_cols) + 1)]
    texts = [df[name] for name in (base_col, *other_cols)]
    hashed = df.select(struct("*"), *map(paragraph_digests, texts))
    fingerprinted = hashed.toDF("row", *digest_cols).withColumns(
        {
            name: fingerprint(col(source))
            for name, source in zip(fingerprint_cols, digest_cols, strict=True)
        }
    )

    def compare_to_base(n: int) -> Column:
        def summarise_diff(diff: Column) -> Column:
            intersection_size = size(digest_cols[0]) - size(diff["only_left"])
            union_size = size(digest_cols[0]) + size(diff["only_right"])
            return struct(
                col(fingerprint_cols[n]).alias("fingerprint"),
                diff["only_left"].alias("removed"),
                diff["only_right"].alias("added"),
                coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                    "likeness"
                ),
            )

        inputs = map(
            col,
            (fingerprint_cols[0], fingerprint_cols[n], digest_cols[0], digest_cols[n]),
        )
        return _evaluate_once(reconcile(*inputs), summarise_diff)

    versions = struct(
        *(compare_to_base(n).alias(name) for n, name in enumerate(other_cols, start=1))
    )
    # Use a generator (explode) so this is evaluated once per row, not once per selected field.
    return fingerprinted.select(
        "row",
        col(fingerprint_cols[0]).alias("fingerprint"),
        explode(array(versions)).alias("versions"),
    )


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode an IBLT by peeling pure cells in rounds, until it is empty or none remain."""

    def build_state(
        remaining: Column, only_left: Column, only_right: Column, is_active: Column
    ) -> Column:
        fields = {
            "rest": remaining,
            "only_left": only_left,
            "only_right": only_right,
            "open": is_active,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def find_pure_digests(table: Column, sign: int) -> Column:
        pure = F.filter(
            table, lambda c: (c["count"] == sign) & (c["check"] == F.hash(c["digest"]))
        )
        return array_distinct(pure["digest"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            left, right = decoded[0], decoded[1]
            updates = concat(
                state["rest"],
                _digests_to_cells(left, -1, width),
                _digests_to_cells(right, 1, width),
            )
            return build_state(
                _sum_cells(updates),
                concat(state["only_left"], left),
                concat(state["only_right"], right),
                size(left) + size(right) > 0,
            )

        peeled = _evaluate_once(
            array(
                find_pure_digests(state["rest"], 1),
                find_pure_digests(state["rest"], -1),
            ),
            remove_digests,
        )
        return when(state["open"], peeled).otherwise(state)

    def build_result(state: Column) -> Column:
        decoded = (
            sort_array(state[side]).alias(side) for side in ("only_left", "only_right")
        )
        return struct(*decoded, (size(state["rest"]) == 0).alias("complete"))

    def peel_batch(state: Column, exponent: Column) -> Column:
        rounds = array_repeat(lit(0), F.pow(2, exponent).cast("int"))
        return when(state["open"], aggregate(rounds, state, peel_once)).otherwise(state)

    def decode_table(table: Column) -> Column:
        # Each round permanently empties a cell, so one round per cell is enough. F.aggregate can't
        # exit early and copies its state at every step, so run rounds in batches of doubling size.
        exponents = sequence(lit(1), ceil(log2(size(table) + 2)))
        empty = array().cast("array<long>")
        return aggregate(
            exponents,
            build_state(table, empty, empty, lit(True)),
            peel_batch,
            build_result,
        )

    return _evaluate_once(cells, decode_table)


def _digests_to_cells(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign=1``) or delete (``sign=-1``) each digest."""

    def build_updates(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, lit(n)), width) * NUM_HASHES + n
            for n in range(NUM_HASHES)
        )
        return array(
            *(
                _build_cell(index, lit(sign), digest, F.hash(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, build_updates))


def _sum_cells(updates: Column) -> Column:
    """Aggregate cell ``updates`` into a table by sorting on cell index and reducing each run."""

    def merge_cells(a: Column, b: Column) -> Column:
        xors = (a[name].bitwiseXOR(b[name]) for name in ("digest", "check"))
        return _build_cell(a["cell"], a["count"] + b["count"], *xors)

    def reduce_runs(ordered: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(ordered, i)["cell"].eqNullSafe(get(ordered, i - 1)["cell"])

        def reduce_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(ordered, start + 2, stop - start - 1),
                ordered[start],
                merge_cells,
            )

        return _evaluate_once(
            F.filter(sequence(lit(0), size(ordered)), is_boundary),
            lambda offsets: transform(
                F.slice(offsets, 2, size(offsets)),
                lambda stop, i: reduce_run(offsets[i], stop),
            ),
        )

    sums = _evaluate_once(sort_array(updates), reduce_runs)
    return F.filter(
        sums, lambda c: (c["count"] != 0) | (c["digest"] != 0) | (c["check"] != 0)
    )


def _parse_fingerprint(serialized: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        index, count, digest, checksum = (fields[n].cast("long") for n in range(4))
        return _build_cell(
            index, sign * count.cast("int"), digest, checksum.cast("int")
        )

    cell_strings = array_remove(split(serialized, ","), "")
    return transform(transform(cell_strings, lambda text: split(text, ":")), parse_cell)


def _build_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
