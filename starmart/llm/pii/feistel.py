"""Keyed permutations over finite domains of any size.

Uses a Feistel network over two moduli whose product just covers the domain, with cycle walking for
the few out-of-range results (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

NUM_ROUNDS = 12


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation for each domain size and tweak. Set ``inverse`` to reverse it."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within ``range(domain_size)``."""
        left_modulus = math.isqrt(domain_size - 1) + 1
        moduli = (left_modulus, -(-domain_size // left_modulus))
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.inverse else (range(NUM_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_index in rounds:
                side = round_index % 2
                message = (
                    f"{round_index}|{domain_size}|{halves[1 - side]}|{tweak}".encode()
                )
                shift = int.from_bytes(hmac.digest(self.key, message, "sha512"))
                halves[side] = (halves[side] + sign * shift) % moduli[side]
            value = halves[0] * moduli[1] + halves[1]
            if value < domain_size:
                return value

    def fields[T](
        self, values: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute the values jointly as one mixed-radix integer, keeping each in its own domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
