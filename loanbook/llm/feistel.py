"""Keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking.

The construction follows Black and Rogaway (2002), "Ciphers with arbitrary finite domains", with
HMAC-SHA-512 as the round function. It is not a certified implementation of a standard.
"""

import hmac
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Cipher with an independent permutation per ``tweak``. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the integers below ``domain_size`` that satisfy ``is_allowed``."""
        modulus = isqrt(domain_size - 1) + 1
        while True:
            value = self._permute_square(value, modulus, f"{tweak}/{domain_size}")
            if value < domain_size and is_allowed(value):
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol in its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _permute_square(self, value: int, modulus: int, tweak: str) -> int:
        halves = list(divmod(value, modulus))
        for round_index in reversed(range(_ROUNDS)) if self.inverse else range(_ROUNDS):
            target = round_index % 2
            message = f"{tweak}/{round_index}/{halves[1 - target]}".encode()
            shift = int.from_bytes(hmac.digest(self.key, message, "sha512"))
            halves[target] = (
                halves[target] + (-shift if self.inverse else shift)
            ) % modulus
        return halves[0] * modulus + halves[1]
