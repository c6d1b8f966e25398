"""Daily bars from SQLite databases in a folder.

Each file is read as a whole by one task and opened in memory, so it can lie in any
storage that Spark reads; a file may have up to 2 GB.  Columns are named by position.
"""

from __future__ import annotations

import sqlite3
import sys
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE = "StockData"
SCHEMA = (
    "file_name string, id long, symbol string, date string, open double, close double, low double, high double, "
    "volume long, scraped_at timestamp"
)
ROWS = 10_000  # rows handed on together


def _utc(text: str | None) -> datetime | None:
    time = datetime.fromisoformat(text) if text is not None else None
    return time if time is None or time.tzinfo else time.replace(tzinfo=timezone.utc)


def read_rows(table: str):
    """A kernel turning database files into the rows of ``table``."""
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), *[pa.float64()] * 4, pa.int64(), pa.timestamp("us", "UTC")]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = path.as_py().rsplit("/", 1)[-1]
                db = sqlite3.connect(":memory:")
                try:
                    db.deserialize(content.as_py())
                    found = db.execute("SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ?", (table,)).fetchone()
                except sqlite3.DatabaseError as error:
                    raise ValueError(f"{name} is not a SQLite database") from error
                if not found:
                    raise ValueError(f"{name} has no table {table}")
                rows = db.execute(f'SELECT * FROM "{table}"')
                while part := rows.fetchmany(ROWS):
                    *values, scraped = zip(*part)
                    columns = [[name] * len(part), *values, [_utc(t) for t in scraped]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
                db.close()

    return run


def read_bar_databases(spark: SparkSession, folder: str, table: str = TABLE) -> DataFrame:
    """Every row of every ``*.db`` file in ``folder``, with the file's name.

    The table must have the nine columns of a bar dump in order: id, ticker, day, open,
    close, low, high, volume and the time of collection (ISO text, UTC unless it says
    otherwise).  Nothing is validated.  A file without the table is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.db").load(folder)
    return files.select("path", "content").mapInArrow(read_rows(table), SCHEMA)
