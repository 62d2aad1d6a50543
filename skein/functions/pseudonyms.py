"""Lasting pseudonyms: a keyed digest that nobody can look up without the secret."""

from __future__ import annotations

import hashlib
import hmac
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pseudonyms that a task remembers before it starts afresh.
REMEMBERED = 100_000


def pseudonym(value: Column | str, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``value`` under ``secret``, as 64 hexadecimal digits; null stays null.

    Equal values get equal pseudonyms wherever the secret is the same.  The secret travels
    inside the function: as a literal it would show in query plans and event logs.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes, or trying all secrets would find the values")

    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str | None, str | None] = {None: None}
        for values in batches:
            distinct = values.dictionary_encode()
            for v in distinct.dictionary.to_pylist():
                if v not in known:
                    known[v] = hmac.new(secret, v.encode(), hashlib.sha256).hexdigest()
            found = pa.array([known[v] for v in distinct.dictionary.to_pylist()], pa.string())
            yield found.take(distinct.indices)
            if len(known) > REMEMBERED:
                known = {None: None}

    return digests(value)
