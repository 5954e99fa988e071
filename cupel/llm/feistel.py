"""A keyed permutation of mixed-radix symbol strings, implemented as a Spark expression.

Uses an alternating Feistel network with symbol-wise addition and SHA-256 as the round function,
following Bellare, Rogaway and Spies, "The FFX Mode of Operation for Format-Preserving Encryption"
(2010).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    left,
    lit,
    pmod,
    sha2,
    transform,
    when,
)

from cupel.llm.expressions import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection over arrays that satisfy ``0 <= symbols[i] < radices[i]``.

    Each round shifts the symbols at either even or odd positions by a keyed hash of the other half.
    Every symbol stays within its own radix, so no cycle walking is needed.
    """
    rounds = list(reversed(range(ROUNDS)) if inverse else range(ROUNDS))

    def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
        def shift_symbols(seed: Column) -> Column:
            def shift_symbol(value: Column, i: Column) -> Column:
                shift = conv(left(_digest(seed, i), lit(15)), 16, 10).cast("bigint")
                shifted = pmod(value - shift if inverse else value + shift, bases[i])
                return when(i % 2 == round_index % 2, shifted).otherwise(value)

            return transform(state, shift_symbol)

        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        return let(
            _digest(key, round_index, _join_numbers(bases), _join_numbers(other_half)),
            shift_symbols,
        )

    return let(
        radices,
        lambda bases: aggregate(
            lit(rounds),
            symbols.cast("array<bigint>"),
            lambda state, round_index: apply_round(state, round_index, bases),
        ),
    )


def _join_numbers(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("|", *parts), 256)
