"""Placing rows in shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table, and the
shards take turns claiming their next free slot. Each shard so gets an equal share of the
slots, within one, and when a shard comes or goes, few slots change hands. A row's key
hashes to a slot, and a join with the broadcast table finds the shard in constant time.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.common import read_table

SLOTS = 65_537
#: The broadcast table never has more rows than this.
MOST_SLOTS = 1_000_003


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the owner of each slot. ``slots`` must be a prime above their number."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be given, each once")
    if not len(shards) < slots <= MOST_SLOTS or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime above the number of shards, at most {MOST_SLOTS}")
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` of each row's ``key``.

    Equal keys share a shard. Rows with a null key are spread by a hash of all their columns.
    Columns of ``rows`` that are already named ``slot`` or ``shard`` are replaced.
    """
    rows = rows.drop("slot", "shard")
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    whole_row = F.xxhash64(*[F.col(f"`{c}`").cast("string") if t.startswith("map") else F.col(f"`{c}`") for c, t in rows.dtypes])
    slot = F.pmod(F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(F.col(f"`{key}`"))).otherwise(whole_row), F.lit(slots)).cast("int")
    return rows.withColumn("slot", slot).join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in rows.columns], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each in ``files_per_shard`` files of about equal numbers of slots."""
    part = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition(F.col("shard"), part).write.partitionBy("shard").parquet(path)


def place_documents_job(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of each of the ``documents``, with the length of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return place(docs, [f"shard-{i:05d}" for i in range(shards)])
