"""Document fingerprints that can be subtracted: invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to one cell in each of three rows. A cell holds a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels the paragraphs that both versions
have. A cell left with a single digest gives it away; taking that out of its other cells frees more, and
so on. If this *peeling* gets stuck, both versions are sketched again in larger tables.

A table is a sorted array of its non-empty cells, so its cost follows the paragraphs, not the width.
Everything here is built-in functions on single rows: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column, let
from tillflow.llm.ngrams import WORD_PATTERN
from tillflow.llm.tables import null_to_empty, with_struct_fields

# Cells per row of a fingerprint. It mostly recovers differences of up to about as many paragraphs.
DEFAULT_WIDTH = 8
_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 40
_PEELING_PASSES = 24
_CELL_TYPE = "struct<place: bigint, count: int, digest: bigint, checksum: int>"
_PEEL_RESULT_TYPE = "struct<removed: array<bigint>, added: array<bigint>, complete: boolean, width: bigint>"


def _named_struct(**values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))


def paragraphs(text: Column | str) -> Column:
    """The distinct lines of the whole text that have a word; none if it is null."""
    return F.array_distinct(
        F.filter(
            F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
    )


def paragraph_digests(text: Column | str) -> Column:
    return F.array_distinct(
        F.transform(paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def find_paragraphs_by_digest(text: Column | str, digests: Column | str) -> Column:
    """The paragraphs of a text behind the digests that a comparison recovered."""
    return F.filter(
        paragraphs(text),
        lambda paragraph: F.array_contains(digests, F.xxhash64(paragraph)),
    )


def _get_cell_index(digest: Column, row: Column, width: Column) -> Column:
    return F.pmod(F.xxhash64(digest, row.cast("int"), width), width) * _NUM_HASHES + row


def _build_digest_entries(digest: Column, count: Column, width: Column) -> Column:
    """What adding a digest ``count`` times puts into each row."""
    return F.transform(
        F.lit(list(range(_NUM_HASHES))),
        lambda row: _named_struct(
            place=_get_cell_index(digest, row, width),
            count=count,
            digest=digest,
            checksum=F.hash(digest),
        ),
    )


def _build_all_entries(digests: Column, count: int, width: Column) -> Column:
    return F.flatten(
        F.transform(
            digests, lambda digest: _build_digest_entries(digest, F.lit(count), width)
        )
    )


def _table(entries: Column) -> Column:
    """Sum up the entries of each place, and leave out the cells that come to nothing."""

    def add(cell: Column, entry: Column) -> Column:
        return _named_struct(
            place=cell["place"],
            count=cell["count"] + entry["count"],
            digest=cell["digest"].bitwiseXOR(entry["digest"]),
            checksum=cell["checksum"].bitwiseXOR(entry["checksum"]),
        )

    def sum_runs(ordered: Column) -> Column:
        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), F.get(ordered, start), add
            )

        def is_edge(at: Column) -> Column:
            return ~F.get(ordered, at)["place"].eqNullSafe(
                F.get(ordered, at - 1)["place"]
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(ordered)), is_edge),
            lambda edges: F.transform(
                F.slice(edges, 2, F.size(edges)),
                lambda end, run: sum_run(edges[run], end),
            ),
        )

    cells = let(F.sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _peel(difference: Column, width: Column) -> Column:
    """Take out single digests while there are any: the ``removed``, the ``added``, and whether that was all."""

    def is_single(cell: Column) -> Column:
        digest = cell["digest"]
        belongs = (
            _get_cell_index(digest, cell["place"] % _NUM_HASHES, width) == cell["place"]
        )
        return (
            (F.abs(cell["count"]) == 1) & (cell["checksum"] == F.hash(digest)) & belongs
        )

    def take_out(state: Column, singles: Column) -> Column:
        def go_on(new: Column) -> Column:
            undone = F.concat(
                _build_all_entries(new[0], -1, width),
                _build_all_entries(new[1], 1, width),
            )
            return _named_struct(
                cells=_table(F.concat(state["cells"], undone)),
                removed=F.concat(state["removed"], new[0]),
                added=F.concat(state["added"], new[1]),
                stuck=F.lit(False),
            )

        def with_count(count: int) -> Column:
            return F.array_distinct(
                F.filter(singles, lambda cell: cell["count"] == count)["digest"]
            )

        progress = let(F.array(with_count(1), with_count(-1)), go_on)
        return F.when(F.size(singles) > 0, progress).otherwise(
            state.withField("stuck", F.lit(True))
        )

    def one_pass(state: Column, _: Column) -> Column:
        peeled = let(
            F.filter(state["cells"], is_single),
            lambda singles: take_out(state, singles),
        )
        return F.when(state["stuck"], state).otherwise(peeled)

    def outcome(state: Column) -> Column:
        found = {side: F.sort_array(state[side]) for side in ("removed", "added")}
        return _named_struct(**found, complete=F.size(state["cells"]) == 0, width=width)

    none = F.array().cast("array<bigint>")
    start = _named_struct(
        cells=difference, removed=none, added=none, stuck=F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)), start, one_pass, outcome
    )


def _build_sketch(digests: Column, width: int) -> Column:
    wide = F.lit(width).cast("bigint")
    return _named_struct(
        width=wide,
        paragraphs=F.size(digests),
        cells=_table(_build_all_entries(digests, 1, wide)),
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = F.transform(
        new["cells"], lambda cell: cell.withField("count", -cell["count"])
    )
    return _table(F.concat(old["cells"], negated))


def _serialize_sketch(sketch: Column) -> Column:
    def cell_text(cell: Column) -> Column:
        return F.concat_ws(
            ",", cell["place"], cell["count"], cell["digest"], cell["checksum"]
        )

    return F.concat_ws(
        ";",
        sketch["width"],
        sketch["paragraphs"],
        F.transform(sketch["cells"], cell_text),
    )


def _deserialize_sketch(fingerprint_text: Column) -> Column:
    def read_cell(text: Column) -> Column:
        return let(
            F.split(text, ","),
            lambda values: F.struct(*(values[at] for at in range(4))).cast(_CELL_TYPE),
        )

    def read(parts: Column) -> Column:
        cells = F.transform(F.slice(parts, 3, F.size(parts)), read_cell)
        return _named_struct(
            width=parts[0].cast("bigint"), paragraphs=parts[1].cast("int"), cells=cells
        )

    return let(F.split(fingerprint_text, ";"), read)


def _with_jaccard_similarity(found: Column, old_paragraphs: Column) -> Column:
    """The Jaccard similarity of the two sets of paragraphs: 1 if both are empty, null if peeling got stuck."""
    common = old_paragraphs - F.size(found["removed"])
    united = old_paragraphs + F.size(found["added"])
    return found.withField(
        "likeness",
        F.when(found["complete"], F.coalesce(F.try_divide(common, united), F.lit(1.0))),
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """The text's table as a string of at most ``3 * width`` cells. Equal sets of paragraphs give equal strings."""
    return let(
        let(paragraph_digests(text), lambda digests: _build_sketch(digests, width)),
        _serialize_sketch,
    )


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """What two fingerprints alone tell: the digests ``removed`` and ``added``, ``complete``, ``width``, ``likeness``.

    Unless ``complete``, the digests are only a part of the difference. The result is null if a fingerprint
    is, or if their widths differ.
    """

    def compare(pair: Column) -> Column:
        found = _peel(_subtract_sketches(pair[0], pair[1]), pair[0]["width"])
        told = let(
            found,
            lambda peeled: _with_jaccard_similarity(peeled, pair[0]["paragraphs"]),
        )
        return F.when(pair[0]["width"] == pair[1]["width"], told)

    return let(
        F.array(
            _deserialize_sketch(as_column(old)), _deserialize_sketch(as_column(new))
        ),
        compare,
    )


def compare_versions(
    pairs: DataFrame,
    old: Column | str,
    new: Column | str,
    *,
    width: int = DEFAULT_WIDTH,
    prefix: str = "",
) -> DataFrame:
    """Fingerprint two texts of each row, and find the paragraphs in which they differ.

    Adds ``old_fingerprint``, ``new_fingerprint``, the digests ``removed`` and ``added``, ``likeness``, and the
    ``width`` at which peeling went through, each after ``prefix`` and in place of a column of that name.
    The tables grow fourfold until it does, so texts of any length are compared in full.

    A null text is empty, and two empty texts are alike. The order of paragraphs and their repetition do
    not count. Each row is compared by itself, so repeated rows stay, and no rows give no rows.
    """
    if width < 1:
        raise ValueError("width must be positive")
    widths = F.lit(
        [
            width * _WIDTH_GROWTH_FACTOR**n
            for n in range(40)
            if width * _WIDTH_GROWTH_FACTOR**n <= _MAX_WIDTH
        ]
    ).cast("array<bigint>")

    def compare(digests: Column, sketches: Column) -> Column:
        def attempt(found: Column, wide: Column) -> Column:
            larger = _table(
                F.concat(
                    _build_all_entries(digests[0], 1, wide),
                    _build_all_entries(digests[1], -1, wide),
                )
            )
            difference = F.when(
                wide == width, _subtract_sketches(sketches[0], sketches[1])
            ).otherwise(larger)
            return F.when(found["complete"], found).otherwise(_peel(difference, wide))

        def report(found: Column) -> Column:
            told = _with_jaccard_similarity(found, sketches[0]["paragraphs"])
            values = {
                "old_fingerprint": _serialize_sketch(sketches[0]),
                "new_fingerprint": _serialize_sketch(sketches[1]),
            }
            values |= {
                name: told[name] for name in ("removed", "added", "likeness", "width")
            }
            return _named_struct(
                **{prefix + name: value for name, value in values.items()}
            )

        return F.aggregate(widths, F.lit(None).cast(_PEEL_RESULT_TYPE), attempt, report)

    def sketch_and_compare(digests: Column) -> Column:
        return let(
            F.transform(digests, lambda one: _build_sketch(one, width)),
            lambda sketches: compare(digests, sketches),
        )

    return with_struct_fields(
        pairs,
        let(
            F.array(paragraph_digests(old), paragraph_digests(new)), sketch_and_compare
        ),
    )
