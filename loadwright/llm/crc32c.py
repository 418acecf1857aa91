"""Vectorized CRC-32C (Castagnoli) checksums; the standard library only provides CRC-32.

CRCs are linear, so messages are split into fixed-size blocks that are checksummed together. Each
block's CRC is then advanced past the remaining blocks in its message, and the results are XORed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loadwright.llm.ragged import lengths_to_offsets

POLYNOMIAL = 0x82F63B78
# TFRecord masking constant, added to the rotated checksum.
MASK_DELTA = 0xA282EAD8
BLOCK_BYTES = 64


class Crc32c:
    """A CRC-32C calculator that caches its lookup tables, which take milliseconds to build."""

    def __init__(self) -> None:
        half_words = np.arange(1 << 16, dtype=np.uint32)
        table = np.stack([half_words, half_words << 16])
        preamble = 0xFFFFFFFF
        for _ in range(32):
            table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
            preamble = (
                (preamble ^ POLYNOMIAL) << 1 | 1 if preamble >> 31 else preamble << 1
            )
        self._tables = [table]
        # Leading zero padding leaves the register at zero; the preamble then sets it to the
        # standard initial value, 0xFFFFFFFF.
        self._preamble = preamble.to_bytes(4, "little")

    def __call__(self, messages: Sequence[bytes]) -> np.ndarray:
        """Compute the checksum of each message."""
        sizes = [len(self._preamble) + len(message) for message in messages]
        padded = b"".join(
            part
            for message, size in zip(messages, sizes)
            for part in (bytes(-size % BLOCK_BYTES), self._preamble, message)
        )
        blocks = np.frombuffer(padded, "<u4").reshape(-1, BLOCK_BYTES // 4)
        registers = np.zeros(len(blocks), np.uint32)
        for word in blocks.T:
            registers = self._advance(registers ^ word, 0)

        offsets = lengths_to_offsets([-(-size // BLOCK_BYTES) for size in sizes])
        remaining_blocks = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(blocks)) - 1
        )
        remaining_words = remaining_blocks * (BLOCK_BYTES // 4)
        for bit in range(int(remaining_words.max(initial=0)).bit_length()):
            indices = np.flatnonzero(remaining_words >> bit & 1)
            registers[indices] = self._advance(registers[indices], bit)
        return ~np.bitwise_xor.reduceat(registers, offsets[:-1])

    def masked(self, messages: Sequence[bytes]) -> np.ndarray:
        """Compute TFRecord masked checksums, which stay reliable for data with embedded CRCs."""
        checksums = self(messages)
        return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)

    def _advance(self, registers: np.ndarray, power: int) -> np.ndarray:
        """Advance the CRC registers by ``2 ** power`` 32-bit words of zeros."""
        while len(self._tables) <= power:
            self._tables.append(self._advance(self._tables[-1], len(self._tables) - 1))
        low, high = self._tables[power]
        return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)
