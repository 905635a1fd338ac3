"""Full refreshes: each table of a manifest is extracted to a stage, transformed into a second one, and loaded.

Each completed step writes a step record to the staging area, so an interrupted refresh can resume where it left off.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martflow import files
from martflow.operators.inline import inline_table
from martflow.session import run_concurrently
from martflow.sources import Source, StageArea, Target, read_manifest, read_stage
from martflow.sources.manifest import Manifest
from martflow.sources.tables import unqualified_name

log = logging.getLogger(__name__)

Step = Literal["extract", "transform", "load"]
TableTransform = Callable[[DataFrame, str], DataFrame]
DataFrameSupplier = Callable[[], DataFrame]

_STAGE_OF_STEP = {"extract": "extracted", "transform": "transformed"}


@dataclass(frozen=True)
class StepRecord:
    """Record of a completed step: its run and attempt, output folder or table, row count and schema."""

    run_token: str
    attempt: int
    written_to: str
    row_count: int
    columns: dict


@dataclass
class TableOutcome:
    """Result of refreshing one table: its completed steps and the error, if any."""

    table: str
    receipts: dict[Step, StepRecord] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def status(self) -> Literal["loaded", "failed", "skipped"]:
        """The refresh status. ``skipped`` means that the table stopped before the load step without an error."""
        if self.error is not None:
            return "failed"
        return "loaded" if "load" in self.receipts else "skipped"

    @contextmanager
    def containing_failure(self) -> Iterator[None]:
        """Catch any exception and record it on this outcome instead of failing the run."""
        try:
            yield
        except Exception as error:
            log.warning("could not refresh %s: %s", self.table, error)
            self.error = error


class Refresh:
    """A single refresh attempt that stages data in ``stages`` and loads it into ``target``.

    Passing the staging area's most recent ``run_id`` resumes that run as a new attempt, skipping steps that earlier
    attempts completed. Any other id, or none, starts a new run.
    """

    def __init__(
        self, target: Target, stages: StageArea, run_id: str | None = None
    ) -> None:
        self.spark = stages.spark
        self.target = target
        self.stages = stages
        run_file = f"{stages.root}/_run.json"
        last_run = files.read_json(self.spark, run_file)
        if run_id is not None and last_run is not None and last_run["run_id"] == run_id:
            self._token = last_run["token"]
            self.attempt = last_run["attempt"] + 1
        else:
            self._token, self.attempt = uuid.uuid4().hex, 1
        files.write_json(
            self.spark,
            run_file,
            {"run_id": run_id, "token": self._token, "attempt": self.attempt},
        )

    def tables(
        self,
        source: Source,
        manifest: Manifest,
        schema: str,
        transform: TableTransform,
        extract: TableTransform = lambda df, table: df,
        stop_after: Mapping[str, Step] | None = None,
    ) -> list[TableOutcome]:
        """Refresh all tables in the manifest concurrently into ``schema``.

        ``extract`` applies filters and projections that can be pushed down to the source, and ``transform`` runs on
        the extracted stage; both receive the DataFrame and the table name. ``stop_after`` maps a table to the last
        step to run. A table's failure is reported in its outcome and does not affect the other tables.
        """

        def refresh_table(table: str, last_step: Step) -> TableOutcome:
            name = unqualified_name(table)
            outcome = TableOutcome(table)
            with outcome.containing_failure():
                read_extracted = self._stage(
                    outcome, "extract", lambda: extract(source.read(table), name)
                )
                if last_step == "extract":
                    return outcome
                read_transformed = self._stage(
                    outcome, "transform", lambda: transform(read_extracted(), name)
                )
                if last_step == "load":
                    self._load(
                        outcome,
                        f"{schema}.{name}",
                        read_transformed,
                        after=[outcome.receipts["transform"]],
                    )
            return outcome

        last_steps = {
            table: (stop_after or {}).get(table, "load")
            for table in read_manifest(manifest)
        }
        self.target.ensure_schema(schema)
        return run_concurrently(
            self.spark,
            (partial(refresh_table, table, step) for table, step in last_steps.items()),
        )

    def derived_table(
        self, table: str, get_df: DataFrameSupplier, inputs: list[TableOutcome]
    ) -> TableOutcome:
        """Rebuild ``schema.table`` from its upstream tables, but only if all of them are loaded."""
        outcome = TableOutcome(unqualified_name(table))
        if all(upstream.status == "loaded" for upstream in inputs):
            with outcome.containing_failure():
                self._load(
                    outcome,
                    table,
                    get_df,
                    after=[upstream.receipts["load"] for upstream in inputs],
                )
        return outcome

    def _stage(
        self, outcome: TableOutcome, step: Step, get_df: DataFrameSupplier
    ) -> DataFrameSupplier:
        """Stage the step's output unless it is already up to date, and return a function that reads it."""
        record = self._earlier(outcome.table, step, after=outcome.receipts.values())
        if record is None or not files.exists(self.spark, record.written_to):
            df = get_df()
            folder, row_count = self.stages.write(
                df, outcome.table, _STAGE_OF_STEP[step]
            )
            record = self._sign(outcome.table, step, folder, row_count, df.schema)
        outcome.receipts[step] = record
        schema = StructType.fromJson(record.columns)
        return partial(
            read_stage, self.spark, record.written_to, self.stages.fmt, schema
        )

    def _load(
        self,
        outcome: TableOutcome,
        table: str,
        get_df: DataFrameSupplier,
        after: Iterable[StepRecord],
    ) -> None:
        """Overwrite the target table unless it is already up to date for this run."""
        record = self._earlier(outcome.table, "load", after)
        if record is None or not self.target.holds(table):
            loaded = self.target.replace(get_df(), table)
            record = self._sign(
                outcome.table, "load", table, loaded.count(), loaded.schema
            )
        outcome.receipts["load"] = record

    def _earlier(
        self, table: str, step: Step, after: Iterable[StepRecord]
    ) -> StepRecord | None:
        """Return this run's record for the step, or None if there is none or an upstream step has since been rerun."""
        saved_record = files.read_json(
            self.spark, self.stages.path(table, f"_{step}.json")
        )
        if saved_record is None or saved_record["run_token"] != self._token:
            return None
        return (
            StepRecord(**saved_record)
            if all(upstream.attempt <= saved_record["attempt"] for upstream in after)
            else None
        )

    def _sign(
        self,
        table: str,
        step: Step,
        destination: str,
        row_count: int,
        schema: StructType,
    ) -> StepRecord:
        record = StepRecord(
            self._token, self.attempt, destination, row_count, schema.jsonValue()
        )
        files.write_json(
            self.spark, self.stages.path(table, f"_{step}.json"), asdict(record)
        )
        log.info("%s: %s wrote %d rows", table, step, row_count)
        return record


def raise_failures(outcomes: Iterable[TableOutcome]) -> None:
    """Raise an ``ExceptionGroup`` with the errors of all failed tables, if there are any."""
    failed = [outcome for outcome in outcomes if outcome.error is not None]
    if failed:
        tables = ", ".join(outcome.table for outcome in failed)
        raise ExceptionGroup(
            f"could not refresh {tables}", [outcome.error for outcome in failed]
        )


def outcome_report(spark: SparkSession, outcomes: Iterable[TableOutcome]) -> DataFrame:
    """Return one row per table with its status, its row count if loaded, and its error if failed."""
    rows = (
        (
            outcome.table,
            outcome.status,
            outcome.receipts["load"].row_count if outcome.status == "loaded" else None,
            (
                None
                if outcome.error is None
                else f"{type(outcome.error).__name__}: {outcome.error}"
            ),
        )
        for outcome in outcomes
    )
    return inline_table(
        spark, rows, "table_name string, status string, row_count long, error string"
    )


def step_report(spark: SparkSession, outcomes: Iterable[TableOutcome]) -> DataFrame:
    """Return one row per completed step with the attempt that completed it and the number of rows written."""
    rows = (
        (outcome.table, step, record.attempt, record.row_count)
        for outcome in outcomes
        for step, record in outcome.receipts.items()
    )
    return inline_table(
        spark, rows, "table_name string, step string, attempt int, row_count long"
    )
