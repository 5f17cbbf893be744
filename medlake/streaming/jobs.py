"""Streaming jobs over raw clinical record versions.

Rows arrive in any order and split into any batches.  Each job keeps the latest
version of every record in a bucketed table beside the stream's offsets, in the
checkpoint folder.  A batch reads and rewrites only the buckets it has rows for, and
what it changes in the result follows from the versions it replaces.  Batches are
told apart by their number, never by a clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import dashboard, reports
from medlake.streaming.versions import BucketedTable, previous_version, publish, read_current


def ddl(schema) -> str:
    """A schema as text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A file stream of raw rows (``path`` a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _state(spark: SparkSession, out_dir: str, name: str, schema: str, keys: list[str], **options) -> BucketedTable:
    return BucketedTable(spark, f"{out_dir}/checkpoint/tables/{name}", schema, keys, **options)


# ------------------------------------------------------------ upsert stream

def _curated(spark: SparkSession, out_dir: str, schema: str, buckets: int) -> BucketedTable:
    return BucketedTable(spark, f"{out_dir}/curated", schema, ["id"], buckets=buckets)


def upsert_evaluations(spark: SparkSession, source_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 16):
    """Merge streamed evaluation versions into a curated table keyed by id.

    An incoming row replaces a stored one only when its write_date is larger, and
    replaying a batch writes the same files again.  Returns the streaming query."""
    schema = spark.read.parquet(source_path).schema
    curated = _curated(spark, out_dir, ddl(schema), buckets)
    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(curated.merge), f"{out_dir}/checkpoint", available_now)


def curated_evaluations(spark: SparkSession, out_dir: str, schema: str, buckets: int = 16) -> DataFrame:
    return _curated(spark, out_dir, schema, buckets).read()


# ------------------------------------------------------- latest hb points

READING = "id bigint, patient_id bigint, date timestamp_ntz, hb double, write_date timestamp_ntz"
POINT = "patient_id bigint, part int, evaluation_id bigint, ts timestamp_ntz, value double"
# A patient's readings are kept in this many parts, since one patient may own a large share of all.
PATIENT_PARTS = 8


def _readings(spark: SparkSession, out_dir: str, buckets: int) -> tuple[BucketedTable, BucketedTable, BucketedTable]:
    """Each evaluation's latest version; all readings by patient; and the latest ones of every part of a patient."""
    by_patient = ["patient_id", "part"]
    return (_state(spark, out_dir, "evaluations", READING, ["id"], buckets=buckets),
            _state(spark, out_dir, "readings", f"{READING}, part int, held boolean", ["patient_id", "id"],
                   bucket_by=by_patient, buckets=buckets),
            _state(spark, out_dir, "points", POINT, ["patient_id", "evaluation_id"], bucket_by=by_patient, buckets=buckets))


def latest_points_stream(spark: SparkSession, source_path: str, out_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 16):
    """Keep each patient's latest twenty haemoglobin points up to date.

    A later version can change a reading, take it away or give it to another patient,
    which brings an older one back into the latest twenty.  So all readings are kept by
    patient.  A reading that was taken away stays as a row that no longer holds."""
    schema = spark.read.parquet(source_path).schema
    evaluations, readings, points = _readings(spark, out_dir, buckets)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("id", "patient_id", "date", "hb", "write_date")
        changes = evaluations.changes(batch, batch_id)
        part = F.pmod(F.xxhash64("id"), F.lit(PATIENT_PARTS)).cast("int")
        complete = F.col("date").isNotNull() & F.col("hb").isNotNull()
        gone = changes.where("old.patient_id is not null and not old.patient_id <=> new.patient_id").select(
            "old.id", "old.patient_id", "old.date", "old.hb", "new.write_date", F.lit(False).alias("held"))
        here = changes.select("new.*").where("patient_id is not null").withColumn("held", complete)
        moved = here.unionByName(gone).withColumn("part", part)
        touched = readings.touched(moved)
        readings.merge(moved, batch_id)
        held = readings.read(only=touched).where("held")
        latest = dashboard.latest_points(held.withColumn("key", F.struct("patient_id", "part")), "key", "date", "id", "hb")
        points.replace(latest.select("key.*", "evaluation_id", "ts", "value"), batch_id, touched)
        evaluations.merge(batch, batch_id)

    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(step), f"{out_dir}/checkpoint", available_now)


def current_points(spark: SparkSession, out_dir: str, buckets: int = 16) -> DataFrame:
    """Each patient's latest points: at most twenty from every part of the patient's readings."""
    points = _readings(spark, out_dir, buckets)[2].read()
    return dashboard.latest_points(points, "patient_id", "ts", "evaluation_id", "value")


# ------------------------------------------------------ activity stream

RECORD = "kind string, id bigint, write_date timestamp_ntz, month timestamp, ward_name string"
COUNTS_SCHEMA = "kind string, month timestamp, ward_name string, n long"


def _count_changes(changes: DataFrame) -> DataFrame:
    """(kind, month, ward_name, n): a changed record leaves its old group (-1) and joins its new one (+1)."""
    group = ("kind", "month", "ward_name")
    return changes.select(*[f"new.{c}" for c in group], F.lit(1).cast("long").alias("n")).union(
        changes.where("old is not null").select(*[f"old.{c}" for c in group], F.lit(-1).cast("long").alias("n")))


def activity_stream(spark: SparkSession, evaluations_path: str, registrations_path: str,
                    out_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, buckets: int = 16):
    """Keep the monthly activity report current as raw rows stream in.

    The report is small; it is the sum of the changes of all batches and is published
    whole after each one."""
    ev_schema = spark.read.parquet(evaluations_path).schema
    ir_schema = spark.read.parquet(registrations_path).schema

    def records(df, kind, ts):
        return df.select(F.lit(kind).alias("kind"), "id", "write_date",
                         reports.month_of(F.col(ts)).alias("month"), "ward_name")

    ev = records(read_stream(spark, evaluations_path, ev_schema, max_files_per_trigger),
                 "consultation", "date")
    ir = records(read_stream(spark, registrations_path, ir_schema, max_files_per_trigger),
                 "hospitalization", "admission_date")
    counts_dir, report_dir = f"{out_dir}/counts", f"{out_dir}/report"
    latest = _state(spark, out_dir, "records", RECORD, ["kind", "id"], buckets=buckets)

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = previous_version(s, counts_dir, batch_id, COUNTS_SCHEMA)
        counts = (prev.unionByName(_count_changes(latest.changes(batch, batch_id)))
                  .groupBy("kind", "month", "ward_name").agg(F.sum("n").alias("n"))
                  .filter(F.col("n") != 0))
        publish(counts, counts_dir, batch_id)
        latest.merge(batch, batch_id)
        counts = s.read.schema(COUNTS_SCHEMA).parquet(f"{counts_dir}/v={batch_id}")
        side = lambda kind, name: (counts.filter(F.col("kind") == kind)
                                   .select("month", "ward_name", F.col("n").alias(name)))
        publish(reports.combine_metrics(side("consultation", "consultation_count"),
                                        side("hospitalization", "hospitalization_count")),
                report_dir, batch_id)

    return _run(ev.unionByName(ir).writeStream.foreachBatch(step), f"{out_dir}/checkpoint", available_now)


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/report")
