"""Token shard file format: a wavelet matrix (Claude and Navarro, 2012) plus document metadata.

Tokens are assigned codes in descending order of frequency. Bit plane 0 holds the most significant
bit of every code; each subsequent plane holds the next bit, after a stable partition moves codes
with a 0 in the previous plane to the front. Rank (counting bits) and select (locating bits) queries
then trace a token through the planes.

    header      `_HEADER_FORMAT`: magic bytes, the token, document and distinct token counts, and
                the directory size
    directory   one Zstandard frame of 64-bit integers: document ids, their null mask, document
                lengths, the code-to-token mapping, and each block's popcount and size in bytes
    blocks      the planes in order, one Zstandard frame for every `BLOCK_BITS` bits

A lookup reads the directory and only the blocks it needs. All integers are little-endian.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tidelog.llm.batches import lengths_to_offsets

BLOCK_BITS = 2**16
_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8s4Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def serialize_shard(
    doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> bytes:
    """Serialize document ids, document lengths and concatenated tokens to the shard format."""
    frequencies = np.bincount(tokens)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code.take(tokens)

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    popcounts, blocks = [], []
    for shift in reversed(range(_n_planes(len(alphabet)))):
        plane = (codes & (1 << shift)) != 0
        for start in range(0, len(tokens) + 1, BLOCK_BITS):
            bits = plane[start : start + BLOCK_BITS]
            popcounts.append(np.count_nonzero(bits))
            blocks.append(compressor.compress(np.packbits(bits).tobytes()))
        codes = np.concatenate([codes.compress(~plane), codes.compress(plane)])

    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    sections = (
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
        lengths,
        alphabet,
        popcounts,
        [*map(len, blocks)],
    )
    directory = compressor.compress(
        b"".join(np.asarray(section, "<i8").tobytes() for section in sections)
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(tokens), len(lengths), len(alphabet), len(directory)
    )
    return b"".join([header, directory, *blocks])


class Shard:
    """Reader for an open shard file. Token positions are zero-based and local to the shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(_HEADER_BYTES, 0)
        magic, self.n_tokens, n_docs, n_distinct, directory_size = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._n_planes, self._n_blocks = (
            _n_planes(n_distinct),
            self.n_tokens // BLOCK_BITS + 1,
        )
        directory = self._decompressor.decompress(
            file.read_at(directory_size, _HEADER_BYTES)
        )
        section_ends = np.cumsum(
            [n_docs, n_docs, n_docs, n_distinct, self._n_planes * self._n_blocks]
        )
        sections = np.split(np.frombuffer(directory, "<i8"), section_ends)
        doc_ids, null_mask, lengths, alphabet, popcounts, block_sizes = sections
        self.doc_ids = pa.array(doc_ids, mask=null_mask.astype(bool))
        self.doc_offsets = lengths_to_offsets(lengths)
        self._alphabet = alphabet.astype("<u4")
        self._ones_before = [
            lengths_to_offsets(counts)
            for counts in popcounts.reshape(self._n_planes, -1)
        ]
        self._block_offsets = (
            _HEADER_BYTES + directory_size + lengths_to_offsets(block_sizes)
        )

    def tokens(self) -> np.ndarray:
        """Decode all tokens in their original order."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            bits = np.concatenate(
                [self._bits(plane, block) for block in range(self._n_blocks)]
            )
            n_zeros = self._zeros(plane)
            partitioned_codes = codes
            codes = np.empty_like(partitioned_codes)
            codes[np.flatnonzero(~bits)] = partitioned_codes[:n_zeros]
            codes[np.flatnonzero(bits)] = partitioned_codes[n_zeros:] | (1 << shift)
        return self._alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._n_planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros(plane) + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int) -> int:
        start, end = self._descend(token)[1]
        return int(end - start)

    def positions(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        bits, (start, end) = self._descend(token)
        positions = np.arange(start, end)
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros(plane))
        return positions

    def _descend(self, token: int) -> tuple[list[int], np.ndarray]:
        """Return a token's code bits and the range its occurrences occupy after the last plane."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        if not codes:
            return [], np.zeros(2, np.int64)
        bits = [codes[0] >> shift & 1 for shift in reversed(range(self._n_planes))]
        bounds = np.array([0, self.n_tokens])
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros(plane) + ranks if bit else bounds - ranks
        return bits, bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        ranks = self._ones_before[plane][positions // BLOCK_BITS]
        for block, mask in _iter_block_masks(positions // BLOCK_BITS):
            set_bit_offsets = np.flatnonzero(self._bits(plane, block))
            ranks[mask] += np.searchsorted(
                set_bit_offsets, positions[mask] % BLOCK_BITS
            )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones_before = self._ones_before[plane][:-1]
        block_ranks = (
            ones_before if bit else np.arange(self._n_blocks) * BLOCK_BITS - ones_before
        )
        positions = np.empty_like(ranks)
        for block, mask in _iter_block_masks(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            match_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[mask] = (
                block * BLOCK_BITS + match_offsets[ranks[mask] - block_ranks[block]]
            )
        return positions

    def _zeros(self, plane: int) -> int:
        return self.n_tokens - int(self._ones_before[plane][-1])

    def _bits(self, plane: int, block: int) -> np.ndarray:
        flat_index = plane * self._n_blocks + block
        start, end = self._block_offsets[flat_index : flat_index + 2].tolist()
        packed = self._decompressor.decompress(self._file.read_at(end - start, start))
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
        return bits[: self.n_tokens - block * BLOCK_BITS]


def _n_planes(n_distinct: int) -> int:
    return max(n_distinct - 1, 1).bit_length()


def _iter_block_masks(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((block, blocks == block) for block in np.unique(blocks).tolist())
