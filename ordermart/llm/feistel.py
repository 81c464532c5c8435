"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network with digit-wise addition, as in the FFX mode (Bellare, Rogaway and Spies,
2010). Each round shifts every second digit by an amount derived with SHA-256 from the key and the unchanged digits.
A round can be inverted from those unchanged digits, so the mapping is a bijection for any radices.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from ordermart.llm.expressions import let

ROUNDS = 10


class FeistelCipher:
    """A format-preserving cipher that encrypts with ``key``, or decrypts if ``inverse`` is set."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, tweak: Column | str) -> Column:
        """Encrypt or decrypt an array of ints, each below its radix. Different tweaks give unrelated permutations."""
        rounds = lit(list(range(ROUNDS))[:: self._direction])

        def apply_all_rounds(moduli: Column) -> Column:
            return aggregate(
                rounds,
                digits.cast("array<int>"),
                lambda state, n: apply_round(state, moduli, n),
            )

        def apply_round(state: Column, moduli: Column, round_number: Column) -> Column:
            def is_fixed(i: Column) -> Column:
                return (i + round_number) % 2 == 1

            def shift_digit(digit: Column, i: Column, digest: Column) -> Column:
                shift = self._direction * pmod(xxhash64(digest, i), moduli[i])
                return when(is_fixed(i), digit).otherwise(
                    pmod(digit + shift, moduli[i]).cast("int")
                )

            fixed_digits = F.filter(state, lambda _, i: is_fixed(i)).cast(
                "array<string>"
            )
            message = concat_ws(
                "|", lit(self._key), lit(tweak), round_number, size(state), fixed_digits
            )
            return let(
                sha2(message, 256),
                lambda digest: transform(state, lambda d, i: shift_digit(d, i, digest)),
            )

        return let(radices, apply_all_rounds)
