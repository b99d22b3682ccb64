"""A keyed permutation of mixed-radix numbers, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from haulwatch.llm.documents import let

ROUNDS = 12


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Map `symbols` to an array of the same length whose element `i` is still below `radices[i]`.

    This is an alternating Feistel network whose halves are the even and the odd positions. Each
    round shifts one half by SHA-256 digests of the key and the other half. The rounds are
    invertible by anyone with the key, so distinct inputs never collide.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, position: position % 2 != round_num % 2)
        message = concat_ws(
            "|", key, round_num, radices.cast("string"), fixed_half.cast("string")
        )
        seed = sha2(message, 256)

        def shift_symbol(round_key: Column, symbol: Column, position: Column) -> Column:
            digest = sha2(concat_ws("|", round_key, position), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = ((symbol + shift) % radices[position]).cast("int")
            return when(position % 2 == round_num % 2, shifted).otherwise(symbol)

        return let(
            seed,
            lambda round_key: transform(
                state, lambda x, i: shift_symbol(round_key, x, i)
            ),
        )

    return aggregate(
        sequence(lit(1), lit(ROUNDS)), symbols.cast("array<int>"), apply_round
    )
