"""Small helpers that several corpus operators share."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts that a Python worker gets at once; they can be long, and what a worker once needed it keeps.
BATCH_ROWS = 1000
#: A written table of at most this many bytes may be sent to every executor, where it takes a few times as much.
BROADCAST_BYTES = 8_000_000


def broadcast_if_small(written: DataFrame) -> DataFrame:
    """A table that was just written: sent to every executor if the size of its files allows, else left to a shuffled join."""
    size = int(written._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(written) if size <= BROADCAST_BYTES else written


def limit_batches(spark: SparkSession) -> None:
    """Sends texts to Python workers in batches of ``BATCH_ROWS``, from here on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def same_document(d: str, found: str) -> Column:
    """Join condition between documents, under alias ``d``, and a table with their ``doc_id`` and ``text_hash``."""
    same_text = F.xxhash64(F.col(f"{d}.text")).eqNullSafe(F.col(f"{found}.text_hash"))
    return F.col(f"{d}.doc_id").eqNullSafe(F.col(f"{found}.doc_id")) & same_text


def free_name(columns: list[str], name: str) -> str:
    """``name``, longer by as many underscores as it takes to differ from all ``columns``."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document belongs to the part that no model learns from: CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def held_out_id(doc_id: int) -> bool:
    """``held_out`` for one id in Python."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
