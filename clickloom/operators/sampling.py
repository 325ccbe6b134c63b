"""Seeded random sampling that is reproducible across machines."""

# The constants of the 48-bit linear congruential generator specified for ``java.util.Random``.
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 0xB
_STATE_BITS = 48


def bernoulli_sample_positions(count: int, probability: float, seed: int) -> list[int]:
    """Sample each of the positions ``0 .. count - 1`` independently with the given ``probability``.

    Each position consumes one value of ``java.util.Random(seed).nextDouble()``, so JVM programs can reproduce the sample.
    """
    state = (seed ^ _MULTIPLIER) % 2**_STATE_BITS

    def next_bits(bits: int) -> int:
        nonlocal state
        state = (state * _MULTIPLIER + _INCREMENT) % 2**_STATE_BITS
        return state >> (_STATE_BITS - bits)

    return [
        position
        for position in range(count)
        if ((next_bits(26) << 27) + next_bits(27)) / 2**53 < probability
    ]
