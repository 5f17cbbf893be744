"""Tables that micro-batch jobs keep up to date.

Every batch writes new files under its own number and never changes old ones, so a
batch that is replayed after a failure reads what it read before and writes the same
again.  Readers take the newest batch that was written to the end.

A small table is written whole (:func:`publish`).  A large one is dealt into buckets by
key (:class:`BucketedTable`), and a batch rewrites only the buckets it has rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/v={batch_id}"


def _folder(spark: SparkSession, path: str):
    """The path as the file system that holds it knows it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _numbers(spark: SparkSession, base: str, prefix: str) -> list[int]:
    """The numbers of the subfolders named by a prefix and a number."""
    files, path = _folder(spark, base)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def newest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The number of the last batch (before another one) whose files are complete."""
    for number in reversed(_numbers(spark, base, "v=")):
        if before is None or number < before:
            files, done = _folder(spark, f"{version_path(base, number)}/_SUCCESS")
            if files.exists(done):
                return number
    return None


def previous_version(spark: SparkSession, base: str, batch_id: int, schema: str) -> DataFrame:
    """The table before a batch; empty before the first one."""
    number = newest_version(spark, base, batch_id)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, number))


def publish(df: DataFrame, base: str, batch_id: int) -> None:
    """Write the whole table as it is after a batch."""
    df.write.mode("overwrite").parquet(version_path(base, batch_id))


def read_current(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame:
    """The newest complete version of a published table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(base, newest_version(spark, base)))


class BucketedTable:
    """A table with one row per key, the one with the largest ``version``.

    ``bucket_by`` gives the columns that decide a row's bucket.  ``buckets`` is fixed
    when the table is first written; choose it so that a bucket is a file of a good
    size.  After every batch a manifest says which batch wrote each bucket last.
    Versions of buckets that two later batches have replaced are removed, if this
    object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], bucket_by: list[str] | None = None,
                 buckets: int = 16, version: str = "write_date"):
        self.spark, self.path, self.schema, self.keys, self.version = spark, path.rstrip("/"), schema, keys, version
        self.bucket = F.pmod(F.xxhash64(*(bucket_by or keys)), F.lit(buckets)).cast("int")
        self.buckets = buckets
        self._replaced: list[tuple[int, str]] = []
        self._written: set[int] = set()

    def manifest(self, before: int | None = None) -> dict[int, int]:
        """For each bucket with rows, the batch that wrote it last."""
        number = newest_version(self.spark, f"{self.path}/manifest", before)
        if number is None:
            return {}
        rows = self.spark.read.parquet(version_path(f"{self.path}/manifest", number)).collect()
        if rows[0].buckets != self.buckets:
            raise ValueError(f"{self.path} has {rows[0].buckets} buckets, not {self.buckets}")
        return {r.bucket: r.batch for r in rows if r.bucket is not None}

    def _file(self, bucket: int, batch: int) -> str:
        return f"{version_path(f'{self.path}/data', batch)}/bucket={bucket}"

    def read(self, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The table as it is, or as it was before a batch; ``only`` some of its buckets."""
        paths = [self._file(*item) for item in self.manifest(before).items() if only is None or item[0] in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that rows belong to."""
        return {r[0] for r in rows.select(self.bucket).distinct().collect()}

    def changes(self, batch: DataFrame, batch_id: int, touched: set[int] | None = None) -> DataFrame:
        """The rows of a batch that are newer than the table's: ``new``, and ``old`` (null for a new key)."""
        touched = self.touched(batch) if touched is None else touched
        newest = batch.groupBy(*self.keys).agg(F.max_by(F.struct(*batch.columns), self.version).alias("new"))
        old = self.read(batch_id, touched)
        old = old.select(*self.keys, F.struct(*old.columns).alias("old"))
        return newest.join(old, self.keys, "left").where(
            F.col("old").isNull() | (F.col(f"new.{self.version}") > F.col(f"old.{self.version}"))).select("new", "old")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows that the batch has newer versions of, and add those with new keys."""
        touched = self.touched(batch)
        newer = self.changes(batch, batch_id, touched).select("new.*")
        kept = self.read(batch_id, touched).join(newer.select(*self.keys), self.keys, "left_anti")
        self.replace(kept.unionByName(newer), batch_id, touched)

    def replace(self, rows: DataFrame, batch_id: int, touched: set[int]) -> None:
        """Write the touched buckets anew with these rows, then the manifest."""
        data = version_path(f"{self.path}/data", batch_id)
        rows.withColumn("bucket", self.bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
        before = self.manifest(batch_id)
        now = {b: v for b, v in before.items() if b not in touched} | dict.fromkeys(
            _numbers(self.spark, data, "bucket="), batch_id)
        rows = [(b, v, self.buckets) for b, v in now.items()] or [(None, None, self.buckets)]
        self.spark.createDataFrame(rows, "bucket int, batch long, buckets int").coalesce(1).write.mode(
            "overwrite").parquet(version_path(f"{self.path}/manifest", batch_id))
        self._written.add(batch_id)
        self._replaced += [(batch_id, self._file(b, v)) for b, v in before.items() if b in touched and v in self._written]
        self._remove_replaced(batch_id)

    def _remove_replaced(self, batch_id: int) -> None:
        """Remove files of this object that neither a replay of this batch nor a slow reader needs."""
        for number, path in self._replaced:
            if number < batch_id - 1:
                files, folder = _folder(self.spark, path)
                files.delete(folder, True)
        self._replaced = [item for item in self._replaced if item[0] >= batch_id - 1]
