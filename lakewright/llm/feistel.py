"""A keyed permutation of mixed-radix digit sequences, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions import bind_once

FEISTEL_ROUNDS = 10


def digit(value: Column, radix: Column | int) -> Column:
    """Build a digit struct from a ``value`` in the range ``[0, radix)``."""
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def permute(digits: Column, key: bytes, tweak: Column, inverse: bool = False) -> Column:
    """Apply an alternating Feistel network to an array of ``digit`` structs and return the resulting values.

    The even and odd positions form the two halves. Each round adds an offset to every digit of one half, modulo its
    radix. Offsets come from a SHA-256 hash of the key, the ``tweak`` and the other half. Every round is invertible,
    so this is a bijection on the sequences with these radices. Set ``inverse`` to reverse it.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return position % 2 == round_index % 2

        def shift_digit(element: Column, position: Column, seed: Column) -> Column:
            digest = F.sha2(
                F.concat(F.lit(key), F.concat_ws("|", position, seed).cast("binary")),
                256,
            )
            offset = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
            shifted = F.pmod(
                element["value"] + (-offset if inverse else offset), element["radix"]
            )
            return digit(
                F.when(is_active(position), shifted).otherwise(element["value"]),
                element["radix"],
            )

        masked_state = F.transform(
            state, lambda x, i: F.when(is_active(i), -x["radix"]).otherwise(x["value"])
        )
        message = F.concat_ws(
            "|", tweak, round_index, masked_state.cast("array<string>")
        )
        return bind_once(
            message,
            lambda seed: F.transform(state, lambda x, i: shift_digit(x, i, seed)),
        )

    round_indices = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse))
    return F.aggregate(
        round_indices, digits.cast("array<struct<value: int, radix: int>>"), apply_round
    )["value"]
