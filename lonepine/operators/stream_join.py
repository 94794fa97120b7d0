"""Stream-static joins for tables that are too large to broadcast.

By default, Spark reshuffles the static table on every micro-batch and sends all rows of a hot key
to one task. Here the table is replicated per salt and bucketed once, so only the stream is
shuffled. A stream cannot be counted in advance, so every key gets the same number of salts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.session import shuffle_partitions, stream_salts
from lonepine.sources.scratch import materialize, materialize_bucketed, stored_bytes

SALT = "_salt"
BUCKET_BYTES = 32 << 20


def with_salt(stream: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    """Add ``SALT`` by hashing ``salt_columns`` and the partition ID, which spreads duplicates."""
    row_hash = F.hash(F.spark_partition_id(), *salt_columns)
    return stream.withColumn(
        SALT, F.pmod(row_hash, F.lit(stream_salts(stream.sparkSession)))
    )


def join_bucketed(
    salted_stream: DataFrame, tables: Sequence[DataFrame], keys: Sequence[str], how: str
) -> DataFrame:
    """Join static tables to a salted stream in a single shuffle, using null-safe key equality."""
    spark, tables = salted_stream.sparkSession, [*map(materialize, tables)]
    num_salts = stream_salts(spark)
    key_types = {key: tables[0].schema[key].dataType for key in keys}
    min_buckets = math.ceil(num_salts * max(map(stored_bytes, tables)) / BUCKET_BYTES)
    join_key = F.struct(
        *(F.col(key).try_cast(dtype).alias(key) for key, dtype in key_types.items()),
        SALT,
    )
    joined = salted_stream.withColumn("_address", join_key).drop(SALT)
    for table in tables:
        replicated = table.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        replicated = replicated.withColumn("_address", join_key).drop(*keys, SALT)
        bucketed = materialize_bucketed(
            replicated, "_address", max(min_buckets, shuffle_partitions(spark))
        )
        joined = joined.join(bucketed.hint("merge"), "_address", how)
    return joined.drop("_address")
