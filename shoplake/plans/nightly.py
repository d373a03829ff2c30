"""The nightly pipeline: run the users, sessions and orders jobs in order, then check quality and publish the views.

A run is identified by its ``run_time``. Each job's result is written to the ``run_log`` table; the first failure is
logged there and raised. Restarting the same run resumes from the failed job.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, current_timestamp, explode, lit

from shoplake.defaults import RUN_TIME
from shoplake.functions.rows import single_row
from shoplake.joblog import Metrics, log
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.operators.quality import QualityRule
from shoplake.plans.fact_orders import fact_table, rebuild_fact_orders
from shoplake.plans.quality import FACT_RULES, check_quality
from shoplake.plans.sessions import rebuild_sessions, sessions_table
from shoplake.plans.user_dimension import dimension_table, update_dimension
from shoplake.plans.views import churn_view, funnel_view, revenue_view
from shoplake.scratch import scratch_folder
from shoplake.sinks.ledger import applied_files
from shoplake.sinks.table import Table
from shoplake.sources.change_files import feed_paths, read_feed
from shoplake.sources.event_files import read_events
from shoplake.sources.raw_zone import RawZone

# Row count metrics that track data through the stages of each job.
STAGE_COUNTS = (
    "load_rows",
    "change_rows",
    "current_versions",
    "closed_versions",
    "raw_events",
    "deduplicated_events",
    "session_rows",
    "deduplicated_orders",
    "current_users",
    "fact_rows",
)


@dataclass
class NightlyRun:
    """A pipeline run that writes its tables under ``warehouse``, falling back to the location of ``database``.

    Tables and views are registered in ``database`` if set, otherwise in the Spark session. With ``gate``, a failed
    quality rule fails the run so that downstream jobs do not start.
    """

    spark: SparkSession
    warehouse: str | None
    run_time: datetime
    database: str | None = None
    rules: Sequence[QualityRule] = FACT_RULES
    gate: bool = False

    def __post_init__(self) -> None:
        if not self.warehouse and not self.database:
            raise ValueError("A run needs a warehouse folder or a database.")
        self.users = dimension_table(self.spark, **self._table("users_scd2"))
        self.sessions = sessions_table(self.spark, **self._table("sessions"))
        self.fact = fact_table(self.spark, **self._table("fact_orders"))
        self.quality_results = Table(self.spark, **self._table("quality_results"))
        self.run_log = Table(self.spark, **self._table("run_log"))

    def _table(self, table_name: str) -> dict[str, str]:
        name = f"{self.database}.{table_name}" if self.database else table_name
        return {
            "place": f"{self.warehouse}/{table_name}" if self.warehouse else name,
            "name": name,
        }

    def from_files(self, input_dir: str) -> DataFrame:
        """Run on the CSV and JSON files in ``cdc/users``, ``cdc/orders`` and ``clickstream`` under ``input_dir``."""

        def read_cdc_feed(
            layout: FeedLayout, applied: DataFrame | None = None
        ) -> DataFrame:
            return read_feed(
                self.spark, layout, *feed_paths(input_dir, layout), applied=applied
            )

        return self._run(
            {
                "users": lambda: update_dimension(
                    read_cdc_feed(USERS, applied_files(self.users)),
                    self.users,
                    self.run_time,
                ),
                "sessions": lambda: rebuild_sessions(
                    read_events(self.spark, f"{input_dir}/clickstream"), self.sessions
                ),
                "orders": lambda: rebuild_fact_orders(
                    read_cdc_feed(ORDERS), self.users, self.fact
                ),
            }
        )

    def from_tables(self, raw: RawZone) -> DataFrame:
        """Run on a raw zone that has been landed as Parquet."""
        return self._run(
            {
                "users": lambda: update_dimension(
                    raw.feed(USERS), self.users, self.run_time
                ),
                "sessions": lambda: rebuild_sessions(raw.events(), self.sessions),
                "orders": lambda: rebuild_fact_orders(
                    raw.feed(ORDERS), self.users, self.fact
                ),
            }
        )

    def _run(self, jobs: Mapping[str, Callable[[], Metrics]]) -> DataFrame:
        completed_jobs = (
            {row.job for row in self._successes().take(len(jobs))}
            if self.run_log.has()
            else set()
        )
        for step, (job, run_job) in enumerate(jobs.items(), 1):
            if job in completed_jobs:
                log.info("%s: finished by an earlier attempt of this run", job)
                continue
            with self._noting_failure(step, job):
                metrics = run_job()
            self._note(step, job, metrics, None)

        with self._noting_failure(len(jobs) + 1, "quality"):
            check_quality(
                self.fact.read(),
                self.rules,
                self.quality_results,
                self.run_time,
                gate=self.gate,
            )
        for view, table in (
            (churn_view(), self.users),
            (funnel_view(), self.sessions),
            (revenue_view(), self.fact),
        ):
            if completed_jobs:
                table.publish()
            view.publish(table)

        counts = self._successes().select(
            "step", "job", explode("figures").alias("metric", "row_count")
        )
        return counts.filter(col("metric").isin(*STAGE_COUNTS))

    @contextmanager
    def _noting_failure(self, step: int, job: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.error("%s: failed, the run stops: %s", job, error)
            self._note(step, job, {}, f"{type(error).__name__}: {error}")
            raise

    def _successes(self) -> DataFrame:
        return self.run_log.read().filter(
            (col("run_time") == self.run_time) & col("error").isNull()
        )

    def _note(self, step: int, job: str, metrics: Metrics, error: str | None) -> None:
        map_args = (lit(value) for pair in metrics.items() for value in pair)
        entry = single_row(
            self.spark,
            run_time=self.run_time,
            step=step,
            job=job,
            ended_at=current_timestamp(),
            figures=create_map(*map_args).cast("map<string,bigint>"),
            error=lit(error).cast("string"),
        )
        self.run_log.append(entry)


def all_jobs_run(
    spark: SparkSession, raw_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline in a scratch warehouse and return the row counts for each job's stages.

    The result has one row per ``job`` and ``metric``, covering input, deduplicated and output row counts.
    """
    return NightlyRun(spark, scratch_folder(spark, "warehouse"), run_time).from_tables(
        RawZone(spark, raw_dir)
    )
