"""Digests of long texts that come in order, one part after another."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_digests(parts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each ``key`` the SHA-256 of each text column over its rows, the number of rows, and code points.

    All rows of a key must lie in one partition, next to each other and in order.
    Parts are hashed as they pass, so memory does not grow with a key's rows. Returns
    the key, ``parts``, and for each column NAME ``NAME_sha256`` (lowercase hex) and
    ``NAME_chars``. Null parts count as empty.
    """
    fields = [(key, pa.int64()), ("parts", pa.int64())]
    for name in columns:
        fields += [(f"{name}_sha256", pa.string()), (f"{name}_chars", pa.int64())]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, chars, hashes, started = None, 0, [], [], False

        def record() -> list:
            return [current, count, *(value for h, n in zip(hashes, chars, strict=True) for value in (h.hexdigest(), n))]

        def table(rows: list[list]) -> pa.RecordBatch:
            values = zip(*rows, strict=True) if rows else ((),) * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(v, type=t) for v, (_, t) in zip(values, fields, strict=True)], names=[n for n, _ in fields])

        for batch in batches:
            done = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(len(columns) + 1)), strict=True):
                if not started or row[0] != current:
                    if started:
                        done.append(record())
                    current, count, chars, started = row[0], 0, [0] * len(columns), True
                    hashes = [hashlib.sha256() for _ in columns]
                count += 1
                for i, text in enumerate(row[1:]):
                    if text:
                        hashes[i].update(text.encode())
                        chars[i] += len(text)
            yield table(done)
        if started:
            yield table([record()])

    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in fields)
    return parts.select(F.col(key).cast("long").alias(key), *columns).mapInArrow(digest, schema)
