"""Settings for near-duplicate detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class DedupSettings:
    """Similarity thresholds and the LSH banding parameters used to generate candidates.

    `portable_hashes` bands on the BLAKE2b signatures from `portable_fingerprints`, so candidates
    match those of any other system using them, at the cost of much slower hashing. `max_partners` only
    affects performance: above it, clustering switches to a method that does not enumerate a group's pairs.
    """

    shingle_size: int = 5
    slots: int = 64
    band_rows: int = 8
    seed: int = 42
    threshold: float = 0.7
    overlap_threshold: float = 0.7
    portable_hashes: bool = False
    max_partners: int = 64

    def __post_init__(self):
        if (
            min(self.shingle_size, self.slots, self.band_rows) < 1
            or self.slots % self.band_rows
        ):
            raise ValueError(
                "shingle_size and band_rows must be positive, and slots a multiple of band_rows"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        return self.slots // self.band_rows

    @property
    def hashing(self) -> dict[str, int]:
        """The options passed to the fingerprint kernels."""
        return {
            name: getattr(self, name)
            for name in ("shingle_size", "slots", "band_rows", "seed")
        }

    def candidate_chance(self, jaccard: str) -> str:
        """Return a SQL expression for the probability that a pair with this similarity matches in at least one band."""
        return f"(1 - pow(1 - pow({jaccard}, {self.band_rows}), {self.bands}))"
