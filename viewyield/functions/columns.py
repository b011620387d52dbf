"""Cleaning rules, product-id extraction, user buckets and click pricing.

All rules are null-safe and never raise under ANSI mode: bad text turns into
null through ``try_cast`` or a failed regular expression, and a null
predicate drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewyield.config import (
    ACCEPTED_PLACEMENTS,
    BUCKET_PREFIX_LEN,
    CPA_FACTOR,
    CPC_RATE,
    CPC_SCALE,
    DESKTOP_HOST_PREFIX,
    OK_STATUS,
)

# An ASCII decimal number with optional sign, point and exponent, white space
# allowed around it: the values a lenient cast to double accepts as numbers.
NUMERIC_KEY_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Path of a request: everything before the first '?' or '#'.
PATH_PATTERN = r"^([^?#]*)"

# Product page: a path starting with /product; the id is the last digit run
# that follows a '/', found by a greedy scan with no end anchor.
PRODUCT_ID_PATTERN = r"(?s)^/product.*/([0-9]+)"

# The same product id read straight from the raw request: "[^?#]*" cannot
# leave the path, so the last '/'-digit run found is the path's.
REQUEST_PRODUCT_ID_PATTERN = r"^/product[^?#]*/([0-9]+)"

# A base-10 integer with optional sign, white space allowed around it.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_key(user_key="user_key") -> Column:
    """True when the key, trimmed, is an ASCII decimal number."""
    return _col(user_key).rlike(NUMERIC_KEY_PATTERN)


def valid_user(user_key="user_key") -> Column:
    """Not null, not empty and numeric: the user test of the access log."""
    k = _col(user_key)
    return k.isNotNull() & (k != "") & is_numeric_key(k)


def request_path(request="request") -> Column:
    """The request up to, not including, the first '?' or '#'."""
    return F.regexp_extract(_col(request), PATH_PATTERN, 1)


def product_id(path="path") -> Column:
    """Product id of a product-page path as a long; null when there is none."""
    return F.regexp_extract(_col(path), PRODUCT_ID_PATTERN, 1).try_cast("long")


def request_product_id(request="request") -> Column:
    """``product_id(request_path(request))`` with one regular expression.

    Rows not starting with ``/product`` skip the expression.
    """
    r = _col(request)
    return F.when(r.startswith("/product"),
                  F.regexp_extract(r, REQUEST_PRODUCT_ID_PATTERN, 1).try_cast("long"))


def bucket_of(user_key="user_key", n_groups=100, prefix_len: int = BUCKET_PREFIX_LEN) -> Column:
    """Deterministic user bucket: the key's first characters as an integer, modulo the group count.

    ``n_groups`` may be a column, so one pass can bucket for several runs. The
    bucket is null when the prefix is not an integer (for example ``1e5``).
    """
    groups = n_groups if isinstance(n_groups, Column) else F.lit(int(n_groups))
    return bucket_prefix(user_key, prefix_len) % groups


def bucket_prefix(user_key="user_key", prefix_len: int = BUCKET_PREFIX_LEN) -> Column:
    """The key's first characters as an integer (null when they are not one).

    Computing it once lets several bucket counts share the text work.
    """
    prefix = F.substring(_col(user_key), 1, prefix_len)
    return F.regexp_extract(prefix, INTEGER_PATTERN, 1).try_cast("int")


def view_kept(host_prefix: str = DESKTOP_HOST_PREFIX, status: str = OK_STATUS) -> Column:
    """A successful desktop request by a valid user for a product page.

    Conjuncts run cheapest first; the pattern tests come last.
    """
    k = F.col("user_key")
    return ((F.col("status") == F.lit(status))
            & F.col("vhost").startswith(host_prefix)
            & k.isNotNull() & (k != "")
            & F.col("request").startswith("/product")
            & is_numeric_key(k)
            & (request_product_id("request") > 0))


def _click_common(placements) -> Column:
    k = F.col("user_key")
    return ((F.coalesce(F.col("fraud_flag"), F.lit(0)) == 0)
            & (F.col("state") == 1)
            & k.isNotNull() & (k != "")
            & (F.col("item_id") > 0)
            & F.col("placement").isin(list(placements)))


def cpc_click_kept(placements=ACCEPTED_PLACEMENTS) -> Column:
    """Clean paid click: not fraud, regular user, known user and item, product-page placement."""
    return _click_common(placements)


def cpa_click_kept(placements=ACCEPTED_PLACEMENTS) -> Column:
    """Clean action click: the paid-click rules plus a real action (type 0 or null)."""
    return _click_common(placements) & (F.coalesce(F.col("type_id"), F.lit(0)) == 0)


def cpc_revenue(price="price") -> Column:
    """Revenue of a paid click in currency, computed in the order price * 30 / 100."""
    return _col(price).cast("double") * F.lit(CPC_RATE) / F.lit(CPC_SCALE)


def cpa_revenue(offer_price="offer_price", fee="fee") -> Column:
    """Estimated revenue of an action click: offer_price * fee * 0.05."""
    return _col(offer_price).cast("double") * _col(fee).cast("double") * F.lit(CPA_FACTOR)


def utc_date(ts="ts") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts="ts") -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
