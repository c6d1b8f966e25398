"""End-to-end jobs.  Each reads the tables stored under a folder ``root``
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that publish
results also write them under the shared work folder."""
