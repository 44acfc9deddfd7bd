"""Ingest trip files into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import sanitize_column_names
from spokehouse.jobs.files import (
    FILES_PER_BATCH,
    FileLedger,
    get_valid_records,
    iter_file_batches,
    quarantine_records,
)
from spokehouse.jobs.runs import INGESTION_TRIPS, RELOAD_TRIPS, Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.merging import upsert_by_key
from spokehouse.operators.sequences import with_row_number
from spokehouse.operators.sieve import split_by_candidate_keys
from spokehouse.plans.feeds import TRIP_COLUMNS, TRIPS
from spokehouse.session import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    materialized,
)
from spokehouse.sources.days import DateSet
from spokehouse.sources.landing import (
    LandingZone,
    get_header_names,
    add_hidden_file_rejects,
    drop_header_rows,
)

TRIP_QUARANTINE = "trip_files"

_LOADED_CONTEXT = "file_name || ' loaded.'"


def get_trip_landing(warehouse: Warehouse, folder: str) -> LandingZone:
    """Return the trip landing zone at ``folder``. Each file must contain both key columns."""
    return LandingZone(warehouse.spark, folder, TRIPS.keys)


def reload_trips(
    warehouse: Warehouse, folder: str, run: Run, *, follow_headers: bool = False
) -> None:
    """Overwrite the data and schema of bronze trips with all valid records under ``folder``.

    The files are read and parsed once, without caching. With ``follow_headers``, the columns come
    from the headers of the accepted files instead of the default schema.
    """
    landing = get_trip_landing(warehouse, folder)
    with (
        warehouse.log.step(run, RELOAD_TRIPS),
        materialized(landing.headers(landing.files())) as headers,
    ):

        def quarantine_and_drop_rejects(undated: DataFrame) -> DataFrame:
            undated = undated.drop("meta_filename")
            rejected = add_hidden_file_rejects(
                undated.filter("reject_reason != 'header'"), headers
            )
            quarantine_records(warehouse, TRIP_QUARANTINE, rejected, run.id)
            return get_valid_records(drop_header_rows(undated))

        columns = _resolve_source_columns(headers) if follow_headers else TRIP_COLUMNS
        # Null the timestamp of rejected rows so a single write routes them to the undated partition.
        event_time = F.expr(f"IF(reject_reason != 'header', NULL, {TRIPS.time_column})")
        parsed = landing.parse(landing.lines(), headers, columns).withColumns(
            {TRIPS.time_column: event_time, "meta_filename": F.col("file_name")}
        )
        warehouse.bronze(TRIPS).overwrite(
            parsed, sift=quarantine_and_drop_rejects, last_files=[]
        )


def get_landing_status(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return every landing file with its ``status``: ``loaded``, ``rejected`` or ``pending``.

    A file counts as loaded if it is logged as such or bronze has rows with its file name.
    ``load_order`` numbers the distinct pending file names.
    """
    landing = get_trip_landing(warehouse, folder)
    files = checkpoint(
        _with_status(warehouse, landing, _list_landing_files(warehouse, landing))
    )
    pending = (
        files.filter("status = 'pending'").select("file_name", "status").distinct()
    )
    numbered = files.join(
        with_row_number(pending, "file_name", "load_order"), pending.columns, "left"
    )
    return numbered.select(
        "file_path", "file_name", "bronze_rows", "status", "load_order"
    )


def ingest_trips(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    *,
    max_files: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[str]:
    """Upsert pending trip files in name order, up to ``max_files`` if set, and return their names.

    Each batch is applied in a single pass, with the same result as loading its files sequentially.
    Files that share a name count as one. Only the header line is read from deferred files.
    """
    landing = get_trip_landing(warehouse, folder)
    loaded_names = []
    with warehouse.log.step(run, INGESTION_TRIPS):
        unlogged = _list_landing_files(warehouse, landing).filter("NOT logged")
        with materialized(_with_status(warehouse, landing, unlogged)) as files:
            run_concurrently(
                warehouse.spark,
                partial(
                    log_as_loaded, warehouse, files.filter("status = 'loaded'"), run
                ),
                partial(
                    _quarantine_files,
                    warehouse,
                    landing,
                    files.filter("status = 'rejected'"),
                    run,
                ),
            )
            pending = files.filter("status = 'pending'")
            for file_names, headers in iter_file_batches(
                pending, "file_name", files_per_batch, max_files
            ):
                _upsert_files(warehouse, landing, file_names, headers, run)
                loaded_names += file_names
    return loaded_names


def get_audit_entries(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the log entries, with record counts, for the trip files loaded by ``run``."""
    entries = warehouse.log.read().filter(F.col("execution_id") == run.id)
    return entries.filter("file_name IS NOT NULL").selectExpr(
        "file_name", "* EXCEPT (file_name, pipeline_name, log_timestamp)"
    )


def _list_landing_files(warehouse: Warehouse, landing: LandingZone) -> DataFrame:
    """List the landing files, with a ``logged`` flag for those already logged as loaded."""
    entries = warehouse.log.read().filter("step_status = 'LOADED'")
    contexts = entries.selectExpr("additional_context AS context").distinct()
    return (
        landing.files()
        .join(contexts, F.expr(f"context = {_LOADED_CONTEXT}"), "left")
        .selectExpr("* EXCEPT (context)", "context IS NOT NULL AS logged")
    )


def _with_status(
    warehouse: Warehouse, landing: LandingZone, file_listing: DataFrame
) -> DataFrame:
    """Add ``bronze_rows``, the header and ``status`` without opening files already loaded."""
    bronze = warehouse.bronze(TRIPS)
    # New files sort after old ones, so this range filter lets Parquet skip nearly all of bronze.
    min_name, max_name = file_listing.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    row_counts = (
        bronze.read()
        .filter(F.col("meta_filename").between(min_name, max_name))
        .groupBy(F.col("meta_filename").alias("file_name"))
        .agg(F.count("*").alias("bronze_rows"))
    )
    # A run can fail between committing a batch and logging it, so also check the commit metadata.
    in_last_batch = F.col("file_name").isin(
        bronze.version().notes.get("last_files", [])
    )
    files = (
        file_listing.join(row_counts, "file_name", "left")
        .fillna({"bronze_rows": 0})
        .withColumn("loaded", F.expr("bronze_rows > 0 OR logged") | in_last_batch)
    )
    status_sql = "CASE WHEN loaded THEN 'loaded' WHEN accepted THEN 'pending' ELSE 'rejected' END"
    return landing.headers(files, opened="NOT loaded").withColumn(
        "status", F.expr(status_sql)
    )


def log_as_loaded(warehouse: Warehouse, files: DataFrame, run: Run) -> None:
    """Backfill LOADED log entries for files that would look new without their bronze rows."""
    if not files.isEmpty():
        contexts = files.selectExpr(
            f"{_LOADED_CONTEXT} AS additional_context"
        ).distinct()
        warehouse.log.record(run, INGESTION_TRIPS, "LOADED", contexts)


def _quarantine_files(
    warehouse: Warehouse, landing: LandingZone, rejected: DataFrame, run: Run
) -> None:
    """Quarantine rejected files and record them in the ledger so later runs skip them."""
    ledger = FileLedger(warehouse, "rejected_trip_files")
    for _, headers in iter_file_batches(
        ledger.unread(rejected), "file_path", FILES_PER_BATCH
    ):
        with landing.records(headers, TRIPS.keys) as records:
            quarantine_records(warehouse, TRIP_QUARANTINE, records, run.id)
        ledger.enter(headers)


def _upsert_files(
    warehouse: Warehouse,
    landing: LandingZone,
    file_names: Sequence[str],
    headers: DataFrame,
    run: Run,
) -> None:
    bronze = warehouse.bronze(TRIPS)
    warehouse.log.record(
        run, INGESTION_TRIPS, "LOADING", [f"Loading {name}" for name in file_names]
    )
    with (
        landing.records(headers, TRIP_COLUMNS, TRIPS.keys) as records,
        materialized(TRIPS.latest(get_valid_records(records))) as batch,
    ):
        days, _ = run_concurrently(
            warehouse.spark,
            lambda: bronze.days_of(batch),
            lambda: quarantine_records(warehouse, TRIP_QUARANTINE, records, run.id),
        )
        audit_counts = _compute_audit_counts(
            records, bronze.read(DateSet.of(days)), file_names
        )
        upsert = partial(upsert_by_key, batch=batch, keys=TRIPS.keys)
        audit_arrow, _ = run_concurrently(
            warehouse.spark,
            audit_counts.toArrow,
            lambda: bronze.rewrite(days, upsert, last_files=file_names),
        )
    warehouse.log.record(
        run, INGESTION_TRIPS, "LOADED", warehouse.spark.createDataFrame(audit_arrow)
    )


def _compute_audit_counts(
    records: DataFrame, existing: DataFrame, file_names: Sequence[str]
) -> DataFrame:
    """Compute per-file audit counts against the bronze rows that existed before the load."""
    keys = list(TRIPS.keys)
    valid_keys = (
        F.expr(f"IF(reject_reason IS NULL, {key}, NULL) AS {key}") for key in keys
    )
    candidates, _ = split_by_candidate_keys(existing.select(*keys), records, keys)
    existing_keys = candidates.distinct().withColumn("known", F.lit(True))
    key_counts = (
        records.groupBy(*valid_keys, "file_name")
        .agg(F.count("*").alias("sent"))
        .join(existing_keys, keys, "left")
        .withColumn("first_file", F.min("file_name").over(Window.partitionBy(*keys)))
        .withColumn("good", all_not_null(keys))
        .selectExpr(
            "*", "good AND known IS NULL AND file_name = first_file AS inserted"
        )
    )
    all_files = create_local_dataframe(
        records.sparkSession, zip(file_names), "file_name string"
    )
    return (
        key_counts.unionByName(
            all_files.selectExpr("*", "0L AS sent"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(sent) AS records"),
            F.expr("sum(IF(good, 0, sent)) AS rejected_records"),
            F.expr("sum(IF(good, sent - 1, 0)) AS repeated_records"),
            F.expr("count_if(good AND NOT inserted) AS updated_keys"),
            F.expr("count_if(inserted) AS inserted_keys"),
        )
        .withColumn("additional_context", F.expr(_LOADED_CONTEXT))
    )


def _resolve_source_columns(headers: DataFrame) -> dict[str, str]:
    """Map column names to the accepted files' header names, standard columns before new ones."""
    source_names = {*get_header_names(headers), *TRIPS.keys}
    new_names = sorted(source_names.difference(TRIP_COLUMNS))
    standard_columns = {name: name for name in TRIP_COLUMNS if name in source_names}
    return standard_columns | dict(
        zip(sanitize_column_names(new_names, taken=TRIPS.columns), new_names)
    )
