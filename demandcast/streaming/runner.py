"""Running streaming queries to file sinks.

A run drains what the source holds (``availableNow``) or runs on the default
trigger until a time limit, then stops.  Offsets, state and the watermark live
in the checkpoint folder, so a later run with the same checkpoint resumes where
the last one stopped and never emits a window twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def run_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", *,
               drain: bool = True, timeout_s: float | None = None, options: dict | None = None,
               query_name: str | None = None, conf: dict | None = None) -> None:
    """Append ``df`` to a file sink at ``path`` and wait for the run to end.

    With ``drain`` the query processes everything available, however long that
    takes, and stops by itself; a time limit that is reached first stops it and
    raises ``TimeoutError``, since part of the input is then unread.  Without
    ``drain`` it runs on the default trigger for ``timeout_s`` seconds.  A failed
    query raises.
    ``conf`` holds SQL settings for this query only: a streaming query keeps a
    copy of the session settings taken when it starts.
    """
    if not drain and timeout_s is None:
        raise ValueError("a stream that doesn't drain its input needs a time limit")
    writer = (df.writeStream.outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint))
    if fmt == "csv":
        writer = (writer.option("header", False)
                  .option("timestampNTZFormat", CSV_TIME_FORMAT)
                  .option("timestampFormat", CSV_TIME_FORMAT))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    if drain:
        writer = writer.trigger(availableNow=True)
    spark = df.sparkSession
    saved = {k: spark.conf.get(k, None) for k in (conf or {})}
    for k, v in (conf or {}).items():
        spark.conf.set(k, v)
    try:
        query = writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error
    if drain and not finished:
        raise TimeoutError(f"stream stopped after {timeout_s:g} s with input left unread")
