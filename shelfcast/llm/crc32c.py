"""Vectorised CRC-32C for batches of messages. Python's standard library only provides the IEEE CRC-32."""

from collections.abc import Sequence

import numpy as np

from shelfcast.llm.batches import offsets_of

# The Castagnoli polynomial in bit-reversed form.
_POLYNOMIAL = 0x82F63B78
_BLOCK = 128


def _build_block_tables() -> np.ndarray:
    """Build one lookup table per block position, giving each byte value's contribution to the block remainder."""
    remainders = np.arange(256, dtype=np.uint32)
    tables = np.empty((_BLOCK, 256), np.uint32)
    for position in reversed(range(_BLOCK)):
        for _ in range(8):
            remainders = (remainders >> 1) ^ (remainders & 1) * np.uint32(_POLYNOMIAL)
        tables[position] = remainders
    return tables


_TABLES = _build_block_tables()


def _advance_remainders(remainders: np.ndarray, shift_tables: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [shift_tables[byte][(remainders >> 8 * byte) & 255] for byte in range(4)]
    )


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the checksums of one or more messages, each at least four bytes long.

    A CRC is linear and unaffected by leading zeros, so messages are left-padded to a multiple of the
    block size, all blocks are reduced together, and each remainder is advanced past the blocks that follow it.
    """
    sizes = np.array([len(message) for message in messages])
    padded = bytearray().join(
        part
        for message in messages
        for part in (bytes(-len(message) % _BLOCK), message)
    )
    data = np.frombuffer(padded, np.uint8)
    n_blocks = -(-sizes // _BLOCK)
    block_offsets = offsets_of(n_blocks)
    # Initialising the register to all ones is equivalent to inverting the first four bytes.
    data[(block_offsets[1:] * _BLOCK - sizes)[:, None] + np.arange(4)] ^= 0xFF

    blocks = data.reshape(-1, _BLOCK)
    remainders = np.zeros(len(blocks), np.uint32)
    # Process a few thousand blocks at a time so they stay in the CPU cache while their columns are read.
    for start in range(0, len(blocks), 4096):
        chunk = remainders[start : start + 4096]
        for table, column in zip(_TABLES, blocks[start : start + 4096].T, strict=True):
            chunk ^= table.take(column)

    blocks_after = np.repeat(block_offsets[1:], n_blocks) - 1 - np.arange(len(blocks))
    shift_tables = _TABLES[:4]
    for bit in range(int(blocks_after.max()).bit_length()):
        to_advance = np.flatnonzero(blocks_after >> bit & 1)
        remainders[to_advance] = _advance_remainders(
            remainders[to_advance], shift_tables
        )
        shift_tables = _advance_remainders(shift_tables, shift_tables)
    return ~np.bitwise_xor.reduceat(remainders, block_offsets[:-1])
