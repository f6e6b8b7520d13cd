"""Reading document tables and adding columns computed from whole texts.

The input row travels through a text computation unchanged inside one struct
column, ``document``, so that its columns can never clash with computed ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.textarrays import BLOCK_BYTES, blocks
from claimscope.session import table_path, work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the text tables of a folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written under the shared checkpoint folder and read back: short lineage, known size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, in one bucket for each shuffle partition, so that joins on ``key`` leave these rows in place."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only: an external table keeps its files
    return rows


#: A stored table of at most this many narrow rows (about 100 MB in memory) is sent to all executors.
BROADCAST_ROWS = 2_000_000


def join_stored(docs: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a stored table of narrow rows: broadcast up to ``BROADCAST_ROWS`` rows, shuffled beyond."""
    return docs.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, on, how)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    fields: Sequence[T.StructField],
    keep: Iterable[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Columns ``fields`` computed from ``text``, beside ``document``, the input row.

    ``compute`` gets the texts of some rows and returns an array for each field.
    ``keep`` names the input columns that ``document`` retains (default: all). Texts are
    handed over in blocks of about ``block_bytes``.
    """
    names = list(docs.columns if keep is None else keep)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([packed.schema["document"], *fields])

    def run(batches):
        for batch in batches:
            for part in blocks(batch, limit=block_bytes):
                made = compute(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), *[made[f.name] for f in fields]], ["document", *[f.name for f in fields]]
                )

    return packed.mapInArrow(run, schema)
