"""WARC archives: write pages as records, index them, and read records by byte range.

Archives are written by Spark's own text writer, so a retried task leaves no
half-written record.  A page whose payload another page has already is stored as a
revisit record without the payload.

Reading starts with an index: one row per record with its file, offset, length,
URL and digest, made from the record headers.  Records are then selected on the
index alone, sorted by place, and neighbouring byte ranges are read together.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus
from medlake.session import fresh_run_dir, stored
from medlake.sources.lake import read_table

# Smaller payloads are always stored: a revisit record would save little.
REVISIT_BYTES = 1000
# Ranges at most this far apart are read together, up to the size of one read.
GAP, READ = 64 << 10, 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("path string, offset long, length long, page_id long, url string, record_type string, "
         "payload_digest string, payload_bytes long, refers_to long")


def _name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page to WARC files in the folder ``path``.

    pages: page_id, url, html; other columns are not read.  Of pages with equal
    payloads of at least ``REVISIT_BYTES`` bytes, that with the largest page_id is
    a response record and the others are revisits of it.  A null html is an empty
    payload; control characters and spaces in a URL are percent-encoded.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    first = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    url = F.when(F.col("url").rlike("[\\x00-\\x20\\x7F]"), F.url_encode("url")).otherwise(F.col("url"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", _name(F.col("first")))))
        .otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"), http, F.when(revisit, F.lit("")).otherwise(F.col("payload")),
        F.lit("\r\n\r"))  # the writer ends each line with the last line feed
    rows.join(first, "digest", "left").select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file:///" + path[6:]
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, from the headers; payloads are skipped."""
    def scan(batches):
        for batch in batches:
            for name, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                with _open(name) as file:
                    yield from records(name, size, file)

    def records(name, size, file):
        rows, at, begin, data = [], 0, 0, b""
        while at < size:
            ends = []  # of the record's header and of the page's own
            while len(ends) < 2:
                place = data.find(b"\r\n\r\n", ends[-1] if ends else at - begin) if at - begin < len(data) else -1
                if place >= 0:
                    ends.append(place + 4)
                elif begin + len(data) >= size and at == begin:
                    raise ValueError(f"{name}: no complete record at byte {at}")
                else:
                    more = READ // 8 if at > begin or not data else 2 * len(data)
                    begin, data, ends = at, file.read_at(min(more, size - at), at), []
            head = _fields(data[at - begin:ends[0] - 4])
            http = _fields(data[ends[0]:ends[1] - 4])
            end = begin + ends[0] + int(head["content-length"]) + 4
            rows.append((name, at, end - at, _page(head["warc-record-id"]), head.get("warc-target-uri"),
                         head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:"),
                         int(http["content-length"]), _page(head.get("warc-refers-to"))))
            at = end
            if len(rows) == 10_000 or at >= size:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
                rows = []

    names = [field.split()[0] for field in INDEX.split(", ")]
    types = [pa.string() if "string" in field else pa.int64() for field in INDEX.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    return files.where("length > 0").mapInArrow(scan, INDEX)


def read_payloads(index: DataFrame) -> DataFrame:
    """Fetch the payloads of selected response records: page_id, payload.

    ``index`` holds the wanted rows of :func:`index_archives`.
    """
    def fetch(batches):
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length", "page_id"))))
            at = 0
            while at < len(rows):
                path, begin, length, _ = rows[at]
                end, stop = begin + length, at + 1
                while (stop < len(rows) and rows[stop][0] == path and rows[stop][1] - end <= GAP
                       and rows[stop][1] + rows[stop][2] - begin <= READ):
                    end, stop = rows[stop][1] + rows[stop][2], stop + 1
                with _open(path) as file:
                    data = file.read_at(end - begin, begin)
                pages, payloads = [], []
                for _, offset, length, page in rows[at:stop]:
                    record = data[offset - begin:offset - begin + length]
                    http = record.index(b"\r\n\r\n") + 4
                    pages.append(page)
                    payloads.append(record[record.index(b"\r\n\r\n", http) + 4:-4])
                yield pa.RecordBatch.from_arrays([pa.array(pages, pa.int64()), pa.array(payloads, pa.binary())],
                                                 names=["page_id", "payload"])
                at = stop

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("path", "offset", "length", "page_id").repartitionByRange(parts, "path", "offset")
            .sortWithinPartitions("path", "offset").mapInArrow(fetch, "page_id long, payload binary"))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and report what was found for each page."""
    path = fresh_run_dir(spark, "warc")
    write_archives(read_table(spark, corpus_dir, corpus.PAGES), path)
    index = stored(index_archives(spark, path), "warc-index")
    read = read_payloads(index.where("record_type = 'response'")).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.lit("response").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"))
    return read.union(index.where("record_type = 'revisit'").select(read.columns))
