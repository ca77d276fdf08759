"""A compressed FM-index (Ferragina and Manzini, 2000) over the passages of one shard.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by symbol frequency, so its size
in bits per word is close to the word entropy. All methods are vectorised over arrays of queries.
"""

import numpy as np

from loadloom.llm.batches import lengths_to_offsets, run_bounds


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each machine word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & low_mask
        )


class WaveletTree:
    """Supports rank queries over a sequence whose symbols are numbered by descending frequency.

    Symbols are assigned order-preserving Shannon codes. Each level concatenates its nodes into one
    bit vector, and its ``shifts`` map a rank in that level to a position in the child node.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self.smaller = lengths_to_offsets(counts)
        self.lengths = np.maximum(np.ceil(np.log2(len(sequence) / counts)), 1).astype(
            np.uint8
        )
        self.depth = int(self.lengths[-1])
        self.codes = lengths_to_offsets(
            1 << (self.depth - self.lengths.astype(np.int64))
        )[:-1]
        self.levels: list[tuple[BitVector, int, int, np.ndarray]] = []

        codes = self.codes.astype(np.int32)[sequence]
        for level in range(self.depth):
            # Symbols with shorter codes have reached their leaves, which all lie to the left.
            first_symbol = int(np.searchsorted(self.lengths, level, side="right"))
            level_offset = int(self.smaller[first_symbol])
            remaining_bits = self.depth - level - 1
            codes = codes[len(codes) - (len(sequence) - level_offset) :]
            children = codes >> remaining_bits
            bits = (children & 1).astype(bool)
            vector = BitVector(bits)

            prefixes = self.codes[first_symbol:] >> remaining_bits
            positions = self.smaller[first_symbol:-1]
            run_starts = run_bounds(prefixes)[:-1]
            child = prefixes[run_starts]
            parent_start = (
                positions[np.searchsorted(prefixes, child & ~1)] - level_offset
            )
            ones = vector.rank(parent_start)
            min_child = int(child[0])
            shifts = np.zeros(child[-1] - min_child + 1, np.int32)
            parent_rank = np.where(child & 1, ones, parent_start - ones)
            shifts[child - min_child] = positions[run_starts] - parent_rank
            self.levels.append((vector, level_offset, min_child, shifts))

            reordered = np.empty_like(codes)
            for branch_codes in (codes[~bits], codes[bits]):
                ranks = np.arange(-level_offset, len(branch_codes) - level_offset)
                reordered[
                    shifts.take((branch_codes >> remaining_bits) - min_child) + ranks
                ] = branch_codes
            codes = reordered

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's rank at a position.

        ``positions`` has one column per symbol.
        """
        lengths = self.lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self.codes[symbols[order]]
        positions = positions.take(order, axis=1)
        active_starts = np.searchsorted(
            lengths[order], np.arange(lengths.max(initial=0)), side="right"
        )
        for level, first_active in enumerate(active_starts):
            vector, level_offset, min_child, shifts = self.levels[level]
            child = codes[first_active:] >> (self.depth - level - 1)
            level_positions = positions[:, first_active:] - level_offset
            ones = vector.rank(level_positions)
            zeros = level_positions - ones
            positions[:, first_active:] = (
                zeros + (child & 1) * (ones - zeros) + shifts.take(child - min_child)
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)


class FMIndex:
    """Searches short passages for word sequences that also occur under a smaller owner ID.

    ``words`` holds the zero-based word IDs of all passages, concatenated. ``text`` re-encodes them
    as index symbols with a separator after each passage, and ``starts`` holds the passage offsets.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        offsets = lengths_to_offsets(lengths + 1)
        separated = np.insert(words.astype(np.int64) + 1, np.cumsum(lengths), 0)
        frequency_order = np.argsort(-np.bincount(separated), kind="stable")
        word_to_symbol = np.empty(len(frequency_order), np.int32)
        word_to_symbol[frequency_order] = np.arange(len(frequency_order))
        self.text = word_to_symbol[separated]
        self.starts = offsets[:-1]

        suffixes = _build_suffix_array(self.text, offsets[1:] - 1)
        self.transform = WaveletTree(self.text[suffixes - 1])
        # Segment tree for range minimum queries over owner IDs in suffix array order.
        self.first_owners = [np.repeat(owners, lengths + 1)[suffixes]]
        while len(top := self.first_owners[-1]) > 1:
            self.first_owners.append(np.minimum(top[: len(top) - 1 : 2], top[1::2]))

    def has_owner_before(self, intervals: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Check whether each suffix array interval contains an owner ID smaller than the given one.

        The first row of ``intervals`` holds the starts and the second holds the exclusive ends.
        """
        found = np.zeros(len(owners), bool)
        active = np.flatnonzero(intervals[0] < intervals[1])
        low = intervals[0, active]
        high = intervals[1, active]
        for minima in self.first_owners:
            if not len(active):
                break
            hit = np.minimum(minima[low], minima[high - 1]) < owners[active]
            found[active] = hit
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~hit & (low < high))
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found

    def long_matches(
        self, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray, least: int
    ) -> np.ndarray:
        """Search the index for spans of ``text`` and return matches as (span, start, end) columns.

        The matching statistic of an end position is the length of the longest sequence ending there
        that also occurs in a passage with a smaller owner ID. It is computed by backward search and
        reported if it reaches the minimum length ``least``. End positions whose last ``least``
        words lie within a reported match are skipped.
        """
        full_interval = np.array([[0], [len(self.text)]])
        span = np.flatnonzero(ends - starts >= least)
        end = ends[span]
        cursor = end.copy()
        intervals = full_interval.repeat(len(span), axis=1)
        matches = [np.empty((3, 0), np.int64)]
        while len(span):
            intervals = self.transform.last_to_first(self.text[cursor - 1], intervals)
            extended = self.has_owner_before(intervals, owners[span])
            cursor -= extended
            finished = np.flatnonzero(~extended | (cursor == starts[span]))
            matched = finished[end[finished] - cursor[finished] >= least]
            matches.append(np.stack([span[matched], cursor[matched], end[matched]]))

            cursor[finished] = end[finished] = (
                np.minimum(end[finished], cursor[finished] + least) - 1
            )
            intervals[:, finished] = full_interval
            active = np.flatnonzero(end - starts[span] >= least)
            span = span[active]
            cursor = cursor[active]
            end = end[active]
            intervals = intervals.take(active, axis=1)
        return np.concatenate(matches, axis=1)


def _build_suffix_array(text: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Separators are made unique by their position, so no comparison extends past one.
    """
    size = len(text)
    keys = text.astype(np.int64) * size
    keys[separators] += separators
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied, prefix_len = np.arange(size), 1
    while len(tied):
        order = np.argsort(keys, kind="stable")
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        bounds = run_bounds(keys[order])
        group_sizes = np.diff(bounds)
        ranks[sorted_suffixes] = np.repeat(tied[bounds[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes
