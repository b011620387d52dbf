"""Business constants and run parameters of the revenue-per-view analysis."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Desktop product-page placement codes whose clicks count as product revenue.
ACCEPTED_PLACEMENTS = (6, 13, 21, 26, 27, 61, 62, 63, 64, 144,
                       200, 201, 205, 206, 207, 208, 209, 210, 211)

# Host prefix of the desktop site; mobile and API hosts do not start with it.
DESKTOP_HOST_PREFIX = "shop.example."

# HTTP status of a page that loaded without error.
OK_STATUS = "200"

# CPC click price is in internal units: currency = price * 30 / 100.
CPC_RATE = 30
CPC_SCALE = 100

# Estimated share of offer price * fee that an action click earns.
CPA_FACTOR = 0.05

# Number of leading characters of the user key that pick its bucket.
BUCKET_PREFIX_LEN = 7

# Probe product followed across parameter runs.
PROBE_ITEM = 10000777

# Offer variants whose bid and fee blends are correlated with revenue per view.
OFFER_VARIANTS = ("all", "15", "30", "45")


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one revenue-per-view run.

    ``start`` and ``end`` bound the log days, both inclusive. Users are split
    into ``n_groups`` deterministic buckets; items keep only when more than
    ``min_n`` buckets are occupied and the mean is positive.
    """

    start: date = date(2025, 9, 1)
    end: date = date(2025, 11, 30)
    n_groups: int = 100
    min_n: int = 30
    host_prefix: str = DESKTOP_HOST_PREFIX
    status: str = OK_STATUS
    placements: tuple[int, ...] = ACCEPTED_PLACEMENTS

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)


# The analysis span of the logs at hand: three months, 100 buckets, n > 30.
DEFAULT_RUN = RunConfig()
