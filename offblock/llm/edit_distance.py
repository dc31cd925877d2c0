"""Small edit distances as column expressions, with nothing but built-in SQL functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DISTANCE_LIMIT = 30


def banded_edit_distance(one: Column, other: Column, limit: int) -> Column:
    """The Levenshtein distance in characters, or ``limit + 1`` if it is greater. Null if either text is.

    Only the 2 * limit + 1 diagonals around the main one can matter, and their differences fit into the bits of
    one number (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003). The
    common start and end are skipped by bisection, so the work depends on how far apart the edits lie.
    """
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"limit must lie between 0 and {MAX_DISTANCE_LIMIT}")
    is_longer = F.length(one) >= F.length(other)

    def indexable(text: Column) -> Column:
        """Four bytes a character give direct access, and a common margin keeps the band inside the text."""
        return F.encode(F.concat(F.lit(" " * limit), text), "UTF-32")

    def distance(longer: Column, shorter: Column) -> Column:
        def same_start(done: Column, more: Column) -> Column:
            return _utf32_substring(longer, done, more) == _utf32_substring(
                shorter, done, more
            )

        def same_end(done: Column, more: Column) -> Column:
            one_end, other_end = (
                _utf32_substring(text, _utf32_length(text) - done - more, more)
                for text in (longer, shorter)
            )
            return one_end == other_end

        def from_first_difference(start: Column) -> Column:
            end = _utf32_length(shorter) - _longest_match_length(
                same_end, _utf32_length(shorter) - start
            )
            return _advance_band(longer, shorter, start, end, limit)

        return _eval_once(
            _longest_match_length(same_start, _utf32_length(shorter)),
            from_first_difference,
        )

    longer = F.when(is_longer, one).otherwise(other)
    shorter = F.when(is_longer, other).otherwise(one)
    found = _eval_once(
        indexable(longer),
        lambda rows: _eval_once(
            indexable(shorter), lambda columns: distance(rows, columns)
        ),
    )
    is_in_band = F.abs(F.length(one) - F.length(other)) <= limit
    return F.when(is_in_band, found).when(~is_in_band, limit + 1)


def edit_profile(text: Column) -> Column:
    """A text's ``length``, and 64 bits each in which its ``singles`` and ``pairs`` of characters flip one."""

    def flipped(bits: Column, number: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", _long_lit(1), number))

    def step(state: Column, code: Column) -> Column:
        singles = flipped(state["singles"], code)
        pairs = flipped(state["pairs"], F.hash(state["last"], code))
        return F.struct(
            singles.alias("singles"), pairs.alias("pairs"), code.alias("last")
        )

    start = F.struct(
        _long_lit(0).alias("singles"),
        _long_lit(0).alias("pairs"),
        F.lit(0).alias("last"),
    )
    codes = F.transform(F.slice(F.split(text, ""), 1, F.length(text)), F.ascii)
    return F.aggregate(
        codes,
        start,
        step,
        lambda state: state.dropFields("last").withField("length", F.length(text)),
    )


def may_be_within_distance(one: Column, other: Column, limit: int) -> Column:
    """Whether two ``edit_profile`` values allow a distance of at most ``limit``; never false if it is.

    A substitution changes two singles and four pairs, and an insertion or deletion one less of each.
    """
    gap = F.abs(one["length"] - other["length"])
    singles, pairs = (
        F.bit_count(one[name].bitwiseXOR(other[name])) for name in ("singles", "pairs")
    )
    return (gap <= limit) & (singles + gap <= 2 * limit) & (pairs + gap <= 4 * limit)


def _advance_band(
    longer: Column, shorter: Column, start: Column, end: Column, limit: int
) -> Column:
    """Move the band over the characters of ``shorter`` from ``start`` up to ``end``.

    Bit b stands for the row b - limit places below the main diagonal. ``rises`` and ``falls`` mark the cells that
    are one more or one less than the cell above. ``edits`` follows the diagonal that ends in the last cell.
    """
    width = 2 * limit + 1
    band = _long_lit((1 << width) - 1)
    surplus = _utf32_length(longer) - _utf32_length(shorter)

    def state_of(rises: Column, falls: Column, edits: Column) -> Column:
        return F.struct(
            rises.alias("rises"), falls.alias("falls"), edits.alias("edits")
        )

    def neither(one: Column, other: Column) -> Column:
        return F.bitwise_not(one.bitwiseOR(other)).bitwiseAND(band)

    def step(state: Column, column: Column) -> Column:
        rises = state["rises"]
        falls = state["falls"]
        edits = state["edits"]

        def matches_of(character: Column) -> Column:
            is_same = (
                _utf32_substring(longer, column + (bit - limit), F.lit(1)) == character
                for bit in range(width)
            )
            bits = (
                F.shiftleft(same.cast("long"), bit) for bit, same in enumerate(is_same)
            )
            return reduce(lambda one, other: one.bitwiseOR(other), bits)

        def free_diagonals(matches: Column) -> Column:
            carried = (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(matches).bitwiseOR(falls).bitwiseAND(band)

        def advanced(free: Column) -> Column:
            grows = falls.bitwiseOR(neither(free, rises))
            shrinks = free.bitwiseAND(rises)
            below = F.shiftright(free, 1)
            cost = 1 - F.bit_get(free, surplus + limit)
            return state_of(
                shrinks.bitwiseOR(neither(below, grows)),
                below.bitwiseAND(grows),
                edits + cost,
            )

        matches = _eval_once(_utf32_substring(shorter, column, F.lit(1)), matches_of)
        is_idle = (edits > limit) | (column < start)
        return F.when(is_idle, state).otherwise(
            _eval_once(_eval_once(matches, free_diagonals), advanced)
        )

    above = (1 << limit) - 1
    # The sequence starts one early, since it would run backwards rather than be empty.
    columns = F.sequence(start - 1, end - 1)
    return F.aggregate(
        columns,
        state_of(band - above, _long_lit(above), surplus),
        step,
        lambda state: state["edits"],
    )


def _longest_match_length(
    agrees: Callable[[Column, Column], Column], most: Column
) -> Column:
    """The greatest length up to ``most`` over which ``agrees(done, more)`` holds, in halving steps."""

    def extended(done: Column, power: Column) -> Column:
        more = F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            (done + more <= most) & agrees(done, more), done + more
        ).otherwise(done)

    return F.aggregate(
        F.sequence(F.length(F.bin(most)) - 1, F.lit(0)), F.lit(0), extended
    )


def _eval_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _utf32_substring(text: Column, skipped: Column, count: Column) -> Column:
    return F.substring(text, 4 * skipped + 1, 4 * count)


def _utf32_length(text: Column) -> Column:
    return F.shiftright(F.length(text), 2)


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("long")
