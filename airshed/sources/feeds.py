"""Raw feed rows: from CSV files, or from a table of already-parsed lines.

Either way a feed is a DataFrame with the raw columns (``sensor_id``,
``location``, ``lat``, ``lon``, ``timestamp``, the measures ...) and a
``source_file`` column naming the file each line came from.  File selection is
a predicate on ``source_file``, so it is the same for both inputs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.expressions import normal_dir, read_file_path
from airshed.schemas import RAW_TYPES, Feed


def feed_file_predicate(raw_dir: str, feed: Feed, path: str = "source_file"):
    """True for lines read from a file directly in ``raw_dir`` whose name holds the token.

    The path must start with the folder, hold no further '/' after it (no
    deeper folder) and hold the token after it (in the file name),
    case-sensitive.  ``startswith`` and ``contains`` are pushed into the
    Parquet scan to skip row groups; the position checks use ``locate`` rather
    than regular expressions, so the per-row cost is a couple of byte scans.
    """
    prefix = normal_dir(raw_dir) + "/"
    start = len(prefix) + 1
    c = F.col(path)
    return (
        c.startswith(prefix)
        & c.contains(feed.token)
        & (F.locate("/", c, start) == 0)
        & (F.locate(feed.token, c, start) > 0)
    )


def select_feed_rows(readings: DataFrame, raw_dir: str, feed: Feed) -> DataFrame:
    """Keep the lines of ``feed``'s selected files; every line, repeats included."""
    return readings.where(feed_file_predicate(raw_dir, feed))


def read_feed_csv(spark: SparkSession, raw_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's headered CSV files from ``raw_dir`` with declared types.

    * Only top-level files whose name contains the feed token are read: the
      predicate on the path drops files of deeper folders from the listing
      before any is opened.  Zero-byte files contribute nothing.
    * Every file's header is checked against the first one with data
      (``enforceSchema=false``); a file whose columns are in another order
      fails the job instead of silently swapping values.
    * Cells are read as text and converted with ``try_cast``: an unparsable
      cell becomes null, so the cleaning step drops that row instead of the
      whole column turning into strings.
    * Columns are picked by name; extra columns in the files are ignored.
    """
    Path = spark._jvm.org.apache.hadoop.fs.Path
    folder = _literal(normal_dir(raw_dir))
    pattern = Path(f"{folder}/*{feed.token}*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if not len(found):
        raise FileNotFoundError(f"no '{feed.token}' file directly in {raw_dir}")
    filled = next((f.getPath().toString() for f in found if f.isFile() and f.getLen() and f.getPath().getName()[0] not in "._"), None)
    reader = spark.read.option("header", True).option("enforceSchema", False)
    columns = reader.csv(_literal(filled)).columns if filled else []
    missing = [c for c in ("location", "lat", "lon", "timestamp", *feed.measures) if c not in columns]
    if missing:
        raise ValueError(f"{feed.name} files lack required columns {missing}")
    # listed as one folder, since Spark looks up each path of a pattern on its own
    raw = (reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
           .option("recursiveFileLookup", True).option("pathGlobFilter", f"*{feed.token}*").csv(folder))
    cols = [c for c in feed.header if c in columns]
    typed = [F.expr(f"try_cast(`{c}` AS {RAW_TYPES.get(c, T.StringType()).simpleString()})").alias(c)
             for c in cols]
    source = read_file_path()
    out = raw.select(*typed, source.alias("source_file"))
    return select_feed_rows(out, qualify(spark, raw_dir), feed)


def _literal(path: str) -> str:
    """A path that Spark takes as it is, without looking for patterns in it."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def feed_lines_of_texts(files: DataFrame, raw_dir: str, feed: Feed) -> DataFrame:
    """A feed's lines from a table of whole files (``path``, ``content``), with declared types.

    Only top-level files of ``raw_dir`` whose name holds the feed token are taken.  Each
    file's first line names its columns; lines end in LF or CRLF.  A missing or unreadable
    cell is null, so cleaning drops that line alone.
    """
    cells = (files.where(feed_file_predicate(raw_dir, feed, "path")).where(F.length("content") > 0)
             .select(F.col("path").alias("source_file"), F.split("content", r"\r?\n").alias("lines"))
             .select("source_file", F.split(F.col("lines")[0], ",").alias("names"), F.explode(F.slice("lines", 2, F.greatest(F.lit(0), F.size("lines") - 1))).alias("line"))
             .select("source_file", "names", F.split("line", ",").alias("cells")))

    def cell(name: str):
        kind = RAW_TYPES.get(name, T.StringType()).simpleString()
        return F.expr(f"try_cast(if(array_position(names, '{name}') > 0, get(cells, int(array_position(names, '{name}') - 1)), null) AS {kind})").alias(name)

    return cells.select(*[cell(c) for c in ("location", "lat", "lon", "timestamp", *feed.measures)], "source_file")


def qualify(spark: SparkSession, directory: str) -> str:
    """The folder as a fully qualified URI, e.g. '/data/x' -> 'file:/data/x'."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(directory)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return normal_dir(fs.makeQualified(jpath).toString())
