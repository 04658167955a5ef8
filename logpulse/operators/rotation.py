"""Rotated log files that start with the lines the file before them ended with.

The repeated lines are found by fingerprints: sums of line hashes, each times a
power of a base that stands for its place, modulo a prime. Such sums can be built
in pieces, so a file is spread over many tasks, and the fingerprint of any run of
lines follows from two of them. The end of one file and the start of the next are
then compared by one join, however long the overlap is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.workspace import read_back

#: A prime below 2^31: products of two remainders fit into 64 bits.
PRIME = 2**31 - 1
#: Two bases give two independent fingerprints, 62 bits together.
BASES = (1_103_515_245, 630_360_016)
SUMS = ("sum0", "sum1")


def drop_repeated_starts(lines: DataFrame) -> DataFrame:
    """Drop the lines with which a file repeats the end of the file before it.

    ``lines`` has ``file_name, line_no, line_id, line``. Files of a folder follow
    each other by their smallest ``line_id``; a file's lines are in the order of
    ``line_no``, then ``line_id``. The longest run of lines that ends the earlier file
    and starts the later one is dropped from the later one. It may be the whole file.
    Lines are compared as they are, and the earlier file counts in full."""
    ends = repeated_starts(lines).select(
        F.col("file_name").alias("_file"), F.struct(F.col("last_line_no"), F.col("last_line_id")).alias("_end")
    )
    joined = lines.join(ends, F.col("file_name") == F.col("_file"), "left")
    later = F.struct("line_no", "line_id") > F.col("_end")
    return joined.where(F.col("_end").isNull() | later).select(*lines.columns)


def repeated_starts(lines: DataFrame) -> DataFrame:
    """Files that start with repeated lines: ``file_name``, the number of ``lines``,
    and ``last_line_no`` and ``last_line_id`` of the last one."""
    order = ["file_name", "line_no", "line_id"]
    hashed = lines.select(*order, F.xxhash64("line").alias("hash"))
    rows = hashed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = f"{rows.select(*order, 'hash', 'part')._jdf.schema().toDDL()}, place long, sum0 long, sum1 long"
    rows = read_back(rows.mapInPandas(_running_sums, schema), "line-hashes")
    last = F.max_by(F.struct("place", *SUMS), "place").alias("last")
    parts = rows.groupBy("file_name", "part").agg(last, F.min("line_id").alias("first_id")).select("*", "last.*").drop("last")
    parts = parts.groupBy("file_name").applyInPandas(
        _joined_sums,
        "file_name string, part int, ahead long, ahead0 long, ahead1 long, shift0 long, shift1 long,"
        " n long, total0 long, total1 long, first_id long",
    )
    rows = rows.join(read_back(parts, "hash-parts"), ["file_name", "part"]).select(
        *order,
        "hash",
        "n",
        (F.col("ahead") + F.col("place")).alias("place"),
        *((F.col(f"ahead{k}") + F.col(f"shift{k}") * F.col(f"sum{k}")) % PRIME for k in (0, 1)),
        "total0",
        "total1",
        "first_id",
    ).toDF(*order, "hash", "n", "place", *SUMS, "total0", "total1", "first_id")
    return _longest_overlaps(rows)


def _longest_overlaps(rows: DataFrame) -> DataFrame:
    files = rows.groupBy("file_name", "first_id").agg(
        F.min_by("hash", "place").alias("first"), F.max_by("hash", "place").alias("last")
    )
    in_folder = Window.partitionBy(F.regexp_extract("file_name", r"(?s)^(.*)/", 1)).orderBy("first_id")
    pairs = files.select(
        F.lag("file_name").over(in_folder).alias("before"),
        F.lag("last").over(in_folder).alias("end_hash"),
        F.col("file_name").alias("after"),
        F.col("first").alias("start_hash"),
    )
    pairs = read_back(pairs.where(F.col("before").isNotNull()), "file-pairs")
    # An overlap starts with the later file's first line and ends with the earlier one's last.
    ends = rows.join(pairs, (F.col("file_name") == F.col("before")) & (F.col("hash") == F.col("start_hash")))
    shifted = F.pandas_udf(_run_sums, "sum0 long, sum1 long")("total0", "total1", *SUMS, "hash", "place")
    ends = ends.select("after", (F.col("n") - F.col("place") + 1).alias("size"), shifted.alias("sums"))
    starts = rows.join(pairs, (F.col("file_name") == F.col("after")) & (F.col("hash") == F.col("end_hash")))
    starts = starts.select("after", F.col("place").alias("size"), F.struct(*SUMS).alias("sums"), "line_no", "line_id")
    longest = starts.join(ends, ["after", "size", "sums"]).groupBy("after")
    return longest.agg(F.max(F.struct("size", "line_no", "line_id")).alias("end")).select(
        F.col("after").alias("file_name"),
        F.col("end.size").alias("lines"),
        F.col("end.line_no").alias("last_line_no"),
        F.col("end.line_id").alias("last_line_id"),
    )


def _line_values(hashes: pd.Series) -> list[np.ndarray]:
    bits = hashes.to_numpy().astype(np.int64).view(np.uint64)
    return [bits % PRIME, (bits >> np.uint64(32)) % PRIME]


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each of the exponents, modulo the prime, by repeated squaring."""
    result, left = np.ones(len(exponents), np.uint64), exponents.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * np.uint64(base) % PRIME, result)
        base, left = base * base % PRIME, left >> np.uint64(1)
    return result


def _running_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each file within a task from 1, with running sums."""
    name, place, sums = None, 0, [0, 0]
    for batch in batches:
        done = []
        for file_name, rows in batch.groupby("file_name", sort=False):
            if file_name != name:
                name, place, sums = file_name, 0, [0, 0]
            places = place + np.arange(1, len(rows) + 1)
            rows = rows.assign(place=places)
            for k, values in enumerate(_line_values(rows["hash"])):
                running = (np.cumsum(values * _powers(BASES[k], places) % PRIME) + np.uint64(sums[k])) % PRIME
                rows[SUMS[k]] = running.astype(np.int64)
                sums[k] = int(running[-1])
            place = int(places[-1])
            done.append(rows)
        if done:
            yield pd.concat(done)


def _joined_sums(parts: pd.DataFrame) -> pd.DataFrame:
    """Where each part of a file starts, and the factor that moves its sums there."""
    rows, ahead, sums = [], 0, [0, 0]
    for part in parts.sort_values("part").itertuples():
        shifts = [pow(base, ahead, PRIME) for base in BASES]
        rows.append((part.file_name, part.part, ahead, *sums, *shifts))
        sums = [(own + shift * value) % PRIME for own, shift, value in zip(sums, shifts, (part.sum0, part.sum1))]
        ahead += part.place
    columns = ["file_name", "part", "ahead", "ahead0", "ahead1", "shift0", "shift1"]
    return pd.DataFrame(rows, columns=columns).assign(
        n=ahead, total0=sums[0], total1=sums[1], first_id=parts["first_id"].min()
    )


def _run_sums(
    total0: pd.Series, total1: pd.Series, sum0: pd.Series, sum1: pd.Series, hashes: pd.Series, place: pd.Series
) -> pd.DataFrame:
    """Sums of the lines from ``place`` to the file's end, as if they started a file."""
    found = {}
    for k, (total, own, value) in enumerate(zip((total0, total1), (sum0, sum1), _line_values(hashes))):
        at = place.to_numpy()
        value = value * _powers(BASES[k], at) % PRIME
        rest = (total.to_numpy().astype(np.uint64) + np.uint64(PRIME) - own.to_numpy().astype(np.uint64) + value) % PRIME
        back = _powers(pow(BASES[k], -1, PRIME), at - 1)
        found[SUMS[k]] = (rest * back % PRIME).astype(np.int64)
    return pd.DataFrame(found)
