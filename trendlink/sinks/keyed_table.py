"""A keyed table on plain Parquet with upsert semantics.

Parquet has no MERGE, so every write is a new *version*: a folder
``version=<n>`` holding the rows written then. The current table is, per key,
the row of the highest ordering among all versions. Versions live below a
``run=<id>`` folder, so runs that restart their numbering (a streaming job on
a fresh checkpoint starts again at batch 0) never overwrite each other. Writing a version replaces
that folder whole, so a retried write (a re-run micro-batch) changes nothing;
keys missing from a write keep their older rows, which is the upsert the
count and trend tables need. Spark's commit protocol publishes a version only
when its write job succeeds, so readers never see half a version.

Many small versions are folded by :meth:`KeyedTable.compact_into`, which
writes the current state as a single version of a new table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "version"


class KeyedTable:
    """Rows with ``schema``, unique by ``key``; newer rows win by ``order``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: Sequence[str], order: Sequence[str] = (VERSION_COL,)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.order = list(order)

    def _stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("run", T.StringType()),
                             T.StructField(VERSION_COL, T.LongType())])

    def write_version(self, rows: DataFrame, version: int, run: str = "0") -> None:
        """Write ``rows`` as version ``version`` of run ``run`` (replacing any
        earlier write of the same version, so retries are harmless)."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out.write.mode("overwrite").parquet(f"{self.path}/run={run}/{VERSION_COL}={int(version)}")

    def versions(self, run: str, numbers: Iterable[int]) -> DataFrame:
        """Rows of these versions of a run. Only their folders are listed."""
        paths = [f"{self.path}/run={run}/{VERSION_COL}={n}" for n in numbers]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def all_rows(self) -> DataFrame:
        """Every row of every committed version, with its ``version``."""
        try:
            return (self.spark.read.schema(self._stored_schema())
                    .option("basePath", self.path).parquet(f"{self.path}/run=*/{VERSION_COL}=*"))
        except Exception as err:  # no version written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self._stored_schema())
            raise

    def current(self, extra: DataFrame | None = None,
                of: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The table as of now: per key the row with the highest ``order``.

        ``of`` picks the stored rows that still hold.
        ``extra`` rows (same columns plus ``run`` and ``version``) take part as
        if they were stored, e.g. a prior snapshot kept elsewhere.
        """
        rows = of(self.all_rows())
        if extra is not None:
            rows = rows.unionByName(extra.select(*rows.columns))
        value_cols = [c for c in rows.columns if c not in self.key and c != "run"]
        order: list[Column] = [F.coalesce(F.col(c).cast("long"), F.lit(-(2 ** 62))) for c in self.order]
        best = rows.groupBy(*self.key).agg(
            F.max(F.struct(*order, *[F.col(c) for c in value_cols])).alias("_best"))
        return best.select(*self.key, *[F.col(f"_best.{c}").alias(c) for c in value_cols]) \
            .select(*[f.name for f in self.schema.fields])

    def compact_into(self, path: str, version: int = 0) -> "KeyedTable":
        """Write the current state as one version of a new table at ``path``.

        Ordering columns other than ``version`` are kept in the rows, so the
        compacted table orders later writes the same way."""
        target = KeyedTable(self.spark, path, self.schema, self.key, self.order)
        target.write_version(self.current(), version)
        return target
