"""A counting quotient filter (Pandey et al., "A general-purpose counting filter", 2017), built in bulk.

A fingerprint's high bits (the quotient) select its home slot; only the remainder is stored. Remainders
with the same quotient form a sorted run that starts at the home slot or the next free slot after it.
A count above one is stored in extra slots after its remainder, so a fingerprint seen a billion times costs
a slot or two more than one seen once. Fingerprints are stored losslessly, so filters merge exactly and
in any order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.texts import ranges

MAX_LOAD_FACTOR = 0.95
# Minimum slot width, so that slots can hold counter digits.
MIN_SLOT_BITS = 8
_HEADER_FORMAT = "<BBq"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A compact multiset of fingerprints.

    `occupieds` marks the quotients in use, `runends` the last slot of each run, and `counters` the slots
    that hold counter digits.
    """

    fingerprint_bits: int
    quotient_bits: int
    occupieds: np.ndarray
    runends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> CountingQuotientFilter:
        """Build a filter from distinct ascending `fingerprints`, each below 2^`fingerprint_bits`, and their counts."""
        quotient_bits = min(
            fingerprint_bits, int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = fingerprint_bits - quotient_bits
        width = max(remainder_bits, MIN_SLOT_BITS)
        quotients = fingerprints >> remainder_bits
        extra_counts = counts - 1
        n_digits = sum(extra_counts >> shift > 0 for shift in range(0, 63, width))

        packed_offsets = np.cumsum(1 + n_digits) - 1 - n_digits
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        n_slots = int((positions + 1 + n_digits).max(initial=1 << quotient_bits))
        occupieds, runends, counters = (
            np.zeros(n, bool) for n in (1 << quotient_bits, n_slots, n_slots)
        )
        slots = np.zeros(n_slots, np.int64)

        occupieds[quotients] = True
        runends[(positions + n_digits)[np.diff(quotients, append=-1) != 0]] = True
        slots[positions] = fingerprints & (1 << remainder_bits) - 1
        digit_slots = ranges(positions + 1, n_digits)
        shifts = width * ranges(np.zeros_like(positions), n_digits)
        counters[digit_slots] = True
        slots[digit_slots] = (
            np.repeat(extra_counts, n_digits) >> shifts & (1 << width) - 1
        )
        return cls(fingerprint_bits, quotient_bits, occupieds, runends, counters, slots)

    @classmethod
    def merged(
        cls, filters: Iterable[CountingQuotientFilter]
    ) -> CountingQuotientFilter:
        """Merge one or more filters by summing their counts. The filters may differ in size."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # Each filter yields an ascending run, and the stable sort merges runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        return cls.of_sorted(
            fingerprints[group_starts],
            np.add.reduceat(counts, group_starts),
            filters[0].fingerprint_bits,
        )

    @property
    def slot_bits(self) -> int:
        return max(self.fingerprint_bits - self.quotient_bits, MIN_SLOT_BITS)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        # The nth occupied quotient corresponds to the nth run end.
        quotients = np.flatnonzero(self.occupieds)
        ends = np.flatnonzero(self.runends)
        starts = np.maximum(quotients, np.concatenate([[0], ends + 1])[:-1])
        used_slots = ranges(starts, ends - starts + 1)
        is_digit = self.counters[used_slots]
        positions = used_slots[~is_digit]
        digit_slots = used_slots[is_digit]
        entry_indices = np.cumsum(~is_digit)[is_digit] - 1

        counts = np.ones(len(positions), np.int64)
        np.add.at(
            counts,
            entry_indices,
            self.slots[digit_slots]
            << self.slot_bits * (digit_slots - positions[entry_indices] - 1),
        )
        home_slots = np.repeat(quotients, ends - starts + 1)[~is_digit]
        return (
            home_slots << self.fingerprint_bits - self.quotient_bits
            | self.slots[positions],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header followed by the three bit vectors and the slots, all bit-packed."""
        slot_bits = np.unpackbits(
            self.slots.astype("<i8").view(np.uint8).reshape(-1, 8),
            1,
            self.slot_bits,
            "little",
        )
        bits = np.concatenate(
            [self.occupieds, self.runends, self.counters, slot_bits.ravel()]
        )
        header = struct.pack(
            _HEADER_FORMAT, self.fingerprint_bits, self.quotient_bits, len(self.slots)
        )
        return header + np.packbits(bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        fingerprint_bits, quotient_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        width = max(fingerprint_bits - quotient_bits, MIN_SLOT_BITS)
        bits = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ).view(bool)
        *vectors, slot_bits, _ = np.split(
            bits, np.cumsum([1 << quotient_bits, n_slots, n_slots, n_slots * width])
        )
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, : (width + 7) // 8] = np.packbits(
            slot_bits.reshape(n_slots, width), 1, "little"
        )
        return cls(fingerprint_bits, quotient_bits, *vectors, slots.view("<i8").ravel())
