"""Tables that take in changes without being rewritten.

Rows are stored in buckets by a hash of their key. A change reads the buckets of the changed
keys and writes those anew, into a folder of its own. All other files stay as they are.
A small table written last says which folder holds the newest rows of each bucket. So
a change that is interrupted leaves the table as it was, and nothing is ever deleted.

One job at a time may change a table; any number may read it meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BucketTable:
    """Rows under ``path`` in ``buckets`` buckets by their ``key`` columns."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int, schema: T.StructType):
        self.spark, self.path, self.key, self.buckets, self.schema = spark, path.rstrip("/"), list(key), buckets, schema

    @classmethod
    def create(cls, rows: DataFrame, path: str, key: Sequence[str], buckets: int) -> BucketTable:
        """A new table with these rows."""
        table = cls(rows.sparkSession, path, key, buckets, rows.schema)
        table._write(rows, {}, 0)
        return table

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def places(self) -> dict[int, str]:
        """The folder with the newest rows of each bucket that has any."""
        known = self.spark.read.schema("bucket int, folder string, change int").parquet(f"{self.path}/places")
        last = known.agg(F.max("change")).first()[0]
        return {r.bucket: r.folder for r in known.where(F.col("change") == last).collect() if r.folder}

    def _write(self, rows: DataFrame, places: dict[int, str], change: int) -> None:
        """Write the rows as the whole content of their buckets and note where everything is."""
        folder = f"change-{change}-{uuid.uuid4().hex[:12]}"
        dealt = rows.withColumn("bucket", self.bucket()).repartition("bucket")
        dealt.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        # an empty result has no files and no bucket
        written = self.spark.read.schema(T.StructType([*self.schema, T.StructField("bucket", T.IntegerType())])).parquet(f"{self.path}/{folder}")
        now = places | {r.bucket: folder for r in written.select("bucket").distinct().collect()}
        rows_of = [(b, f) for b, f in now.items()] or [(None, None)]
        self.spark.createDataFrame(rows_of, "bucket int, folder string").coalesce(1).write.parquet(f"{self.path}/places/change={change}")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets; only the files of these are opened."""
        places = self.places()
        wanted = [f"{self.path}/{places[b]}/bucket={b}" for b in (places if buckets is None else buckets) if b in places]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets in which the keys of ``rows`` belong."""
        return [r.bucket for r in rows.select(self.bucket()).distinct().collect()]

    def replace(self, rows: DataFrame, buckets: Sequence[int]) -> None:
        """Make ``rows`` the whole content of ``buckets``; the other buckets keep their files."""
        places, wanted = self.places(), set(buckets)
        last = self.spark.read.parquet(f"{self.path}/places").agg(F.max("change")).first()[0]
        self._write(rows, {b: f for b, f in places.items() if b not in wanted}, last + 1)
