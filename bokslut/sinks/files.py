"""Write one file per book and period from distributed rows, and read the files back.

Rows are sorted over many tasks. Each task writes its stretch of lines into one part,
and notes where in it the lines of each file lie. Then every file is put together by
copying its stretches in order, so neither memory nor local disk has to hold a book.
Tasks write through Arrow's file systems (local, HDFS, S3, GCS, ...) to names of their
own; what an unfinished attempt leaves behind is in no list and in no file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# CSV dialect of the report files: comma separated, fields with a comma, quote
# or line break quoted with '"' and inner quotes doubled, blanks kept, NULL as
# an empty field, one header row, UTF-8.
CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "escapeQuotes": "true", "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
}
READ_CSV_OPTIONS = {**CSV_OPTIONS, "header": "true", "encoding": "UTF-8", "multiLine": "true", "emptyValue": "", "mode": "FAILFAST"}

FILE_KEYS = ["book_id", "year_label", "year_code"]  # what a file is for; also the folders it lies in
KEY_FIELDS = [("book_id", pa.string()), ("year_label", pa.int32()), ("year_code", pa.int32())]
STRETCHES = pa.schema([*KEY_FIELDS, ("task", pa.int32()), ("path", pa.string()), ("start", pa.int64()), ("size", pa.int64()),
                       ("n_lines", pa.int64())])
FILES = pa.schema([*KEY_FIELDS, ("path", pa.string()), ("n_lines", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())])
SPARK_TYPES = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long"}
COPIED_AT_ONCE = 8 * 2 ** 20  # bytes


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {SPARK_TYPES[field.type]}" for field in schema)


def csv_line(columns: list[str]) -> Column:
    return F.to_csv(F.struct(*columns), CSV_OPTIONS)


def escaped(value: str) -> str:
    """A folder name for a value, with the characters replaced that Spark replaces in names of partitions."""
    return re.sub("[\x00-\x1f\x7f\"#%'*/:=?\\\\{\\[\\]^]", lambda m: f"%{ord(m[0]):02X}", value)


def write_stretches(folder: str, encoding: str):
    """Write sorted lines into one part per task; yields where each file's lines are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(folder)
        task, path = TaskContext.get().partitionId(), f"{base}/{uuid.uuid4().hex}"
        found: dict[tuple, list[int]] = {}
        part, written = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = part or fs.open_output_stream(path)
            keys, lines = batch.columns[:3], batch.column(3).cast(pa.large_binary())
            changes = np.zeros(batch.num_rows - 1, bool)
            for key in keys:
                changes |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            at = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
            for first, end in zip(borders, borders[1:]):
                data = lines.buffers()[2][int(at[first]):int(at[end])]
                if encoding != "utf-8":
                    data = data.to_pybytes().decode().encode(encoding)
                stretch = found.setdefault(tuple(key[first].as_py() for key in keys), [written, 0, 0])
                part.write(data)
                written += len(data)
                stretch[1:] = written - stretch[0], stretch[2] + end - first
        if part:
            part.close()
        yield pa.RecordBatch.from_pylist([dict(zip(STRETCHES.names, (*key, task, path, *stretch))) for key, stretch in found.items()],
                                         schema=STRETCHES)
    return run


def join_stretches(folder: str, suffix: str, header: bytes):
    """Put each file together from its stretches, behind the header; yields the written files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for book_id, year_label, year_code, stretches in zip(*(c.to_pylist() for c in batch.columns)):
                place = f"{base}/book_id={escaped(book_id)}/year_label={year_label}/year_code={year_code}"
                path = f"{place}/{escaped(book_id)}_{year_label}{suffix}"
                fs.create_dir(place, recursive=True)
                digest, n_bytes, n_lines = hashlib.sha256(header), len(header), 0
                with fs.open_output_stream(path) as file:
                    file.write(header)
                    for s in sorted(stretches, key=lambda s: s["task"]):
                        n_lines, n_bytes, left = n_lines + s["n_lines"], n_bytes + s["size"], s["size"]
                        with fs.open_input_file(s["path"]) as part:
                            part.seek(s["start"])
                            while left:
                                data = part.read(min(left, COPIED_AT_ONCE))
                                if not data:
                                    raise OSError(f"{s['path']} ends before the lines of {path}")
                                file.write(data)
                                digest.update(data)
                                left -= len(data)
                row = (book_id, year_label, year_code, path, n_lines, n_bytes, digest.hexdigest())
                yield pa.RecordBatch.from_pylist([dict(zip(FILES.names, row))], schema=FILES)
    return run


def write_files(lines: DataFrame, files: DataFrame, order: list[str | Column], folder: str, parts: str, listing: str,
                suffix: str, header: str = "", encoding: str = "utf-8") -> DataFrame:
    """Write the column ``line`` into one file for each row of ``files``, also where there are no lines.

    Both tables have the columns ``FILE_KEYS``; lines stand in the order of ``order``,
    each ends in a line feed, and all must exist in ``encoding``. ``folder``, ``parts``
    and ``listing`` are new folders for the files, the parts they are made of (removed
    in the end) and the list of files, which is returned.
    """
    spark = lines.sparkSession
    for place in (folder, parts):
        fs, base = pafs.FileSystem.from_uri(place)
        fs.create_dir(base, recursive=True)
    keys = [F.col(k) for k in FILE_KEYS]
    ordered = keys + [F.col(o) if isinstance(o, str) else o for o in order]
    (lines.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
     .select(F.col("book_id"), *[F.col(k).cast("int").alias(k) for k in FILE_KEYS[1:]],
             F.concat(F.coalesce("line", F.lit("")), F.lit("\n")).alias("line"))
     .mapInArrow(write_stretches(parts, encoding), ddl(STRETCHES)).write.parquet(f"{listing}/stretches"))
    stretch = F.struct("task", "path", "start", "size", "n_lines")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (spark.read.parquet(f"{listing}/stretches").groupBy(*FILE_KEYS).agg(F.collect_list(stretch).alias("stretches")))
    wanted = files.select("book_id", *[F.col(k).cast("int").alias(k) for k in FILE_KEYS[1:]]).distinct().join(found, FILE_KEYS, "left")
    (wanted.select(*FILE_KEYS, F.coalesce("stretches", F.array().cast(found.schema["stretches"].dataType)).alias("stretches"))
     .repartition(tasks, *FILE_KEYS).mapInArrow(join_stretches(folder, suffix, (header + "\n" if header else "").encode(encoding)), ddl(FILES))
     .write.parquet(f"{listing}/files"))
    fs, base = pafs.FileSystem.from_uri(parts)
    fs.delete_dir(base)
    return spark.read.parquet(f"{listing}/files")


def read_files(spark: SparkSession, root: str, run: str, kind: str, columns: list[str], options: dict[str, str]) -> DataFrame:
    """Text columns of the files of one run below ``root``, with what each file is for (from its folders) and its path."""
    schema = ", ".join([f"`{c}` string" for c in columns] + ["run string", ddl(pa.schema(KEY_FIELDS))])
    return (spark.read.schema(schema).options(**options).option("basePath", root).format(kind).load(f"{root}/run={run}")
            .withColumn("_file", F.col("_metadata.file_path")).drop("run"))


def number_file_rows(df: DataFrame, by: list[str], name: str = "row_no") -> DataFrame:
    """Number rows read back from files 1..n per ``by`` group, in file order.

    Each file is read whole by one task (multi-line CSV is not split), so
    ``monotonically_increasing_id`` runs consecutively through a file's rows.
    A file's rows are numbered from its first id, and files of one group are
    taken in name order, which is the order they were written in.
    """
    tagged = df.withColumn("_idx", F.monotonically_increasing_id())
    files = tagged.groupBy(*by, "_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (tagged.join(files.select(*by, "_file", "_first", "_offset"), [*by, "_file"])
            .withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long"))
            .drop("_idx", "_first", "_offset", "_file"))
