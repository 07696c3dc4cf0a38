"""A keyed permutation of mixed-radix numbers, made of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    to_json,
    transform,
    when,
)

from splitline.functions.arrays import bind_once

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies, 2010).

    The halves are the digits at even and at odd places. Each round adds to one half a keyed SHA-256 of the
    other. Every digit keeps its radix, so the result is always in range and no value has to be retried.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map an array of `digits`, each below its radix, to another. Each `tweak` gives an unrelated permutation."""
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)

        def play(state: Column, number: Column, bases: Column) -> Column:
            def shifted(digit: Column, place: Column, seed: Column) -> Column:
                noise = conv(
                    substring(sha2(concat_ws("|", seed, place), 256), 1, 15), 16, 10
                ).cast("bigint")
                moved = pmod(digit + sign * noise, bases[place]).cast("int")
                return when(place % 2 == number % 2, moved).otherwise(digit)

            resting = F.filter(state, lambda _, place: place % 2 != number % 2)
            message = concat_ws(
                "|", lit(self.key), tweak, number, to_json(bases), to_json(resting)
            )
            return bind_once(
                sha2(message, 256),
                lambda seed: transform(state, lambda d, place: shifted(d, place, seed)),
            )

        return bind_once(
            radices,
            lambda bases: aggregate(
                lit(list(rounds)), digits, lambda s, n: play(s, n, bases)
            ),
        )
