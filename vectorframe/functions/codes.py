"""Element codes: normalisation, the core set and the reproducible hash sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six base weather elements that the statistics jobs analyse.
CORE_CODES = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TOBS")

# Years a delivered series may describe.
FIRST_YEAR = 1871
LAST_YEAR = 2013


def normalise_code(col: Column | str) -> Column:
    """Element code with leading and trailing white space removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def hash_fraction(key: Column) -> Column:
    """The first 8 hex digits of md5(key) as an unsigned 32-bit number (long)."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def hash_sample(key: Column, fraction: float) -> Column:
    """Reproducible Bernoulli sample: true when the key's md5 prefix falls below ``fraction`` of 2^32."""
    return hash_fraction(key) < F.lit(float(fraction) * 2.0**32)


def seeded_key(seed: int, *parts: Column) -> Column:
    """Text '<seed>:' followed by the parts joined with ':' (null when any part is null)."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for k, p in enumerate(parts):
        if k:
            pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)
