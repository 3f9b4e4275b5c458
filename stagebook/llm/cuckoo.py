"""A cuckoo filter over cryptographic digests (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

from __future__ import annotations

import random
import struct
from array import array
from collections.abc import Collection

_SLOTS = 4
_MIN_BUCKETS = 16
_MAX_LOAD = 0.9
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A set of 16-bit fingerprints, each stored in one of two candidate buckets of four slots.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, slots: bytes = bytes(2 * _SLOTS * _MIN_BUCKETS)):
        self._slots = array("H", slots)
        self.buckets = len(self._slots) // _SLOTS

    @classmethod
    def of(
        cls, digests: Collection[bytes], buckets: int = _MIN_BUCKETS
    ) -> CuckooFilter:
        """Build a filter from distinct digests, doubling ``buckets`` until they all fit."""
        while True:
            if len(digests) <= _MAX_LOAD * _SLOTS * buckets:
                cuckoo_filter = cls(bytes(2 * _SLOTS * buckets))
                if all(map(cuckoo_filter.add, digests)):
                    return cuckoo_filter
            buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._home(digest)
        return self._find(fingerprint, bucket, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which loses a fingerprint and requires rebuilding the filter."""
        bucket, fingerprint = self._home(digest)
        rng = None
        for _ in range(_MAX_EVICTIONS):
            empty_slot = self._find(0, bucket, fingerprint)
            if empty_slot is not None:
                self._slots[empty_slot] = fingerprint
                return True
            rng = rng or random.Random(digest)
            victim_slot = bucket * _SLOTS + rng.randrange(_SLOTS)
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest. It must have been added; otherwise another digest's fingerprint may be deleted."""
        bucket, fingerprint = self._home(digest)
        slot = self._find(fingerprint, bucket, fingerprint)
        if slot is None:
            raise KeyError(digest.hex())
        self._slots[slot] = 0

    def _home(self, digest: bytes) -> tuple[int, int]:
        """Return a digest's primary bucket and nonzero fingerprint (0 is reserved for empty slots)."""
        bucket_hash, fingerprint = struct.unpack_from("<QH", digest)
        return bucket_hash % self.buckets, fingerprint or 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32 | 1)) % self.buckets

    def _find(self, value: int, bucket: int, fingerprint: int) -> int | None:
        """Return the index of a slot containing ``value`` in either of the fingerprint's buckets, or None."""
        for start in (bucket * _SLOTS, self._other(bucket, fingerprint) * _SLOTS):
            slots = self._slots[start : start + _SLOTS]
            if value in slots:
                return start + slots.index(value)
        return None
