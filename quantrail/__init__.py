"""quantrail: learn and evaluate per-symbol trading policies on Spark.

The package turns raw price bars (daily dumps, intraday feeds, scraped JSON
quotes) into clean, numbered series and trains a recurrent linear trading
policy per symbol by gradient ascent on a Sharpe-style utility.  Every step is
a DataFrame transformation that runs on executors; sequential recurrences are
split into blocks so that no series has to fit in one task.

Sub-packages:

* ``sources``   -- declared schemas, readers, validation and quarantine.
* ``functions`` -- reusable column expressions (cleaning, scores, decisions).
* ``operators`` -- series operators: indexing, scans, recurrences, the epoch
  engine and training.
* ``plans``     -- end-to-end jobs that read a folder of tables and return or
  write results.
* ``streaming`` -- Structured Streaming versions of ingestion and scoring.
"""

__version__ = "0.1.0"
