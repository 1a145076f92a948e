"""User identifiers and deterministic user sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The advertising id that devices send when their user has opted out of tracking.
OPTED_OUT_ID = "00000000-0000-0000-0000-000000000000"

# Last hex digits of the ids in the 25% sample.
QUARTER_SAMPLE_SUFFIXES = ("2", "8", "a", "e")


def user_hash(adv_id: Column) -> Column:
    """Return a 60-bit hash of an advertising id, reproducible across engines. Null for null or opted-out ids."""
    return F.when(
        adv_id != OPTED_OUT_ID,
        F.conv(F.substring(F.md5(adv_id), 1, 15), 16, 10).cast("bigint"),
    )


def in_user_sample(hashed_id: Column, modulus: int) -> Column:
    """Check membership in the 1-in-``modulus`` sample, a subset of the samples for the modulus's divisors."""
    return hashed_id % modulus == 1


def id_suffix(identifier: Column | str) -> Column:
    return F.substring(identifier, -1, 1)


def in_quarter_sample(identifier: Column | str) -> Column:
    """Check whether a hex id is in the 25% sample."""
    return id_suffix(identifier).isin(*QUARTER_SAMPLE_SUFFIXES)


def profile_id(pid: Column | str) -> Column:
    """Return the hashed account id used in the viewing logs."""
    return F.substring(F.sha2(pid, 256), 1, 16)
