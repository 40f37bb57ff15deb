"""Population stability index (PSI), a measure of distribution drift.

By convention, a PSI below 0.1 is stable and above 0.25 indicates significant drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on bin shares, to avoid log(0) for empty bins.
MIN_BIN_SHARE = 0.0001


def stability_term(share: Column, other_share: Column) -> Column:
    """Compute one bin's PSI contribution from its share of each population."""
    p, q = (F.greatest(value, F.lit(MIN_BIN_SHARE)) for value in (share, other_share))
    return (p - q) * F.ln(p / q)
