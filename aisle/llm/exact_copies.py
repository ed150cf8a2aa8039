"""Exact duplicate documents with little data exchanged.

1. Every partition (a sender) sorts short fingerprints of its texts and sends them,
   Golomb-coded, to the owners of the fingerprints' ranges: about a byte and a half
   for each document.
2. An owner marks the fingerprints that came from several senders and returns one bit
   for each that it got.
3. Only texts with a marked fingerprint are shuffled.  They are grouped by their bytes,
   so a fingerprint that two different texts share does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import membership, possible_members, written

#: Fingerprints are drawn from this many values for each document, so about one text in
#: so many is shuffled without need.
SPARSITY = 256
#: Documents whose fingerprints one owner compares at once, at most.
OWNED_DOCUMENTS = 4_000_000

_MESSAGE = "sender int, owner int, n long, rice int, quotients binary, remainders binary, repeated binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct integers from 0 on: the parameter, unary quotients and remainders of their gaps."""
    gaps = np.diff(values, prepend=-1) - 1
    mean = float(gaps.mean()) if len(gaps) else 0.0
    rice = max(0, int(np.log2(max(1.0, mean * 0.69))))
    ends = np.cumsum((gaps >> rice) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(rice)) & 1
    return rice, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(n: int, rice: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1) << rice
    if rice:
        rest = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=n * rice).reshape(n, rice)
        gaps = gaps + rest @ (np.int64(1) << np.arange(rice, dtype=np.int64))
    return np.cumsum(gaps + 1) - 1


def _send(universe: int, owners: int):
    """Function for mapInArrow: fingerprints of one partition to one message for each owner."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        values, counts = np.unique(np.concatenate(own) if own else np.zeros(0, np.int64), return_counts=True)
        sender = TaskContext.get().partitionId()
        cuts = np.searchsorted(values * owners // universe, np.arange(owners + 1))
        rows = []
        for owner in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[owner], cuts[owner + 1])
            repeated = np.packbits(counts[part] > 1).tobytes()
            base = -(-owner * universe // owners)
            rows.append((sender, owner, cuts[owner + 1] - cuts[owner], *golomb_encode(values[part] - base), repeated))
        if rows:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[c.split()[0] for c in _MESSAGE.split(", ")]).astype(
                {"sender": "int32", "owner": "int32", "rice": "int32"}), preserve_index=False)

    return send


def _reply(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer: for each sender, a bit for each fingerprint that another one sent too."""
    parts = [golomb_decode(m.n, m.rice, m.quotients, m.remainders) for m in messages.itertuples()]
    values, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(counts[where] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "shared": [np.packbits(s).tobytes() for s in shared]})


def _suspects(universe: int, owners: int):
    """Function for mapInPandas: a sender's messages and the answers to its duplicate fingerprints."""

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                bits = np.frombuffer(m.shared, dtype=np.uint8) | np.frombuffer(m.repeated, dtype=np.uint8)
                values = golomb_decode(m.n, m.rice, m.quotients, m.remainders) + -(-m.owner * universe // owners)
                yield pd.DataFrame({"fingerprint": values[np.unpackbits(bits, count=m.n).astype(bool)]})

    return suspects


def repeated_fingerprints(fingerprints: DataFrame, universe: int, owners: int) -> DataFrame:
    """Values of a one-column frame, from 0 to universe - 1, that occur more than once."""
    messages = written(fingerprints.mapInArrow(_send(universe, owners), _MESSAGE), "messages")
    replies = messages.groupBy("owner").applyInPandas(_reply, "sender int, owner int, shared binary")
    answered = messages.join(replies, ["sender", "owner"])
    return answered.mapInPandas(_suspects(universe, owners), "fingerprint long").distinct()


def _content(documents: DataFrame) -> Column:
    return F.coalesce(documents["text"], F.lit(""))


def exact_copies(documents: DataFrame) -> DataFrame:
    """Find documents whose texts are identical; the one with the largest doc_id stays.

    Reads ``doc_id`` and ``text``; a null text counts as empty.  Returns one row for each
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Rows
    without a doc_id stay only if no equal text has one.  Of repeated rows with the same
    doc_id and text, one is kept.
    """
    spark = documents.sparkSession
    rows = documents.count()
    universe = max(rows, 1) * SPARSITY
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // OWNED_DOCUMENTS))
    text = _content(documents)
    fingerprint = F.pmod(F.xxhash64(text), F.lit(universe))
    repeated = repeated_fingerprints(documents.select(fingerprint.alias("fingerprint")), universe, owners)

    table = written(membership(repeated.select(F.xxhash64("fingerprint"))), "members")
    texts = documents.select(documents["doc_id"].alias("doc_id"), text.alias("text"), F.xxhash64(fingerprint).alias("key"))
    groups = (
        possible_members(texts, F.col("key"), table)
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    facts = documents.select(documents["doc_id"].alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))
    counted = facts.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    joined = counted.join(groups, "text_sha256", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep.eqNullSafe(F.col("doc_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )
