"""Pipeline runs, their steps and the execution log that records them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.session import create_local_dataframe
from spokehouse.sources.folders import Folder, escape_glob

ENTRY_SCHEMA = (
    "execution_id string, pipeline_name string, step_name string, step_status string,"
    " log_timestamp timestamp_ntz, additional_context string"
)
# The audit columns are only populated in entries that mark a trip file as loaded.
LOG_SCHEMA = (
    f"{ENTRY_SCHEMA}, file_name string, records bigint, rejected_records bigint,"
    " repeated_records bigint, updated_keys bigint, inserted_keys bigint"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A pipeline execution. ``time`` timestamps all its writes; a restart reuses both fields."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    time: datetime = field(default_factory=utc_now)


@dataclass(frozen=True)
class Step:
    """A logged unit of work."""

    pipeline: str
    name: str


DEPLOYMENT = Step("set_up", "DEPLOYMENT")
INGESTION_TRIPS = Step("ingest_trips", "INGESTION_TRIPS")
RELOAD_TRIPS = Step("ingest_trips", "RELOAD_TRIPS")
INGESTION_WEATHER = Step("ingest_weather", "INGESTION_WEATHER")
INGESTION_CSV = Step("ingest_csv", "INGESTION_CSV")
SNAPSHOT = Step("keep_history", "SNAPSHOT")
LOAD_DATA_MART = Step("load_mart", "LOAD_DATA_MART")
ORCHESTRATION = Step("refresh_all", "ORCHESTRATION")


class ExecutionLog:
    """An append-only Parquet log. Each append uses its own folder to allow concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        """Return all log entries, or an empty DataFrame if nothing has been logged."""
        if Folder(self._spark, self._path).last_name("*") is None:
            return create_local_dataframe(self._spark, [], LOG_SCHEMA)
        reader = self._spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(escape_glob(self._path))

    def append(self, entries: DataFrame) -> None:
        """Append complete log entries, such as those imported from an older log."""
        entries.write.parquet(f"{self._path}/{uuid.uuid4().hex}")

    def record(
        self,
        run: Run,
        step: Step,
        status: str,
        details: DataFrame | Iterable[str | None] = (None,),
    ) -> None:
        """Log one entry per context string, or per row of a DataFrame of additional log columns."""
        if not isinstance(details, DataFrame):
            details = create_local_dataframe(
                self._spark, zip(details), "additional_context string"
            ).coalesce(1)
        metadata_columns = {
            "execution_id": F.lit(run.id),
            "pipeline_name": F.lit(step.pipeline),
            "step_name": F.lit(step.name.upper()),
            "step_status": F.lit(status.upper()),
            "log_timestamp": timestamp_ntz_literal(utc_now()),
        }
        self.append(details.withColumns(metadata_columns))

    @contextmanager
    def step(self, run: Run, step: Step) -> Iterator[None]:
        """Log STARTED on entry, then FINISHED on success or FAILED with the error."""
        self.record(run, step, "STARTED")
        try:
            yield
        except Exception as error:
            self.record(run, step, "FAILED", [f"{type(error).__name__}: {error}"])
            raise
        self.record(run, step, "FINISHED")

    def finished_steps(self, run: Run) -> set[str]:
        """Return the names of the steps that ``run`` has completed."""
        is_finished = (F.col("execution_id") == run.id) & (
            F.col("step_status") == "FINISHED"
        )
        step_names = self.read().filter(is_finished).select("step_name").distinct()
        return {name for (name,) in step_names.collect()}
