"""Office-area updates applied while feature responses arrive.

Responses are read from a folder as a stream in arrival order (one Parquet file
per response, oldest first).  Each micro-batch applies its office features in
(fetched_at, source_file, position) order to the office table as left by the
previous batch, with the same rules as the batch upsert, and publishes the rows that
it changed.  Error responses are skipped and listed in ``service_errors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from muniflow.plans.managers import DEFAULT_COUNTIES, kept_offices, upsert_offices
from muniflow.sinks.store import TableStore
from muniflow.sources import gml
from muniflow.streaming.state import arriving_files, as_changes, batch_run, current_rows, gather_changes, run_available

RESPONSE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("typename", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
])
ARRIVAL_ORDER = ("fetched_at", "source_file", "feature_no")


def response_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return arriving_files(spark, RESPONSE_SCHEMA, folder, files_per_batch)


def run_office_stream(stream: DataFrame, stored: DataFrame, store: TableStore, checkpoint: str, counties=DEFAULT_COUNTIES) -> DataFrame:
    """Office table after every arrived response has been applied in arrival order."""
    columns = ["id", "schluessel", "name", "geom"]
    start = "whole-start"
    if store.committed_run("offices", start) is None:
        store.commit("offices", start, {"offices": store.write_attempt("offices", start, as_changes(stored.select(*columns), -1))})

    def apply(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(batch_id)
        if store.committed_run("offices", run) is not None:
            return
        result = upsert_offices(kept_offices(batch, counties), current_rows(store, "offices", "offices", ["id"]), ARRIVAL_ORDER)
        changed = result.table.join(result.actions.select("id").distinct(), "id", "left_semi")
        store.commit("offices", run, {"offices": store.write_attempt("offices", run, as_changes(changed, batch_id)),
                                      "service_errors": store.write_attempt("service_errors", run, gml.check_service_errors(batch))})

    run_available(stream, apply, checkpoint)
    gather_changes(store, "offices", "offices", ["id"])
    return current_rows(store, "offices", "offices", ["id"]).select(*columns)
