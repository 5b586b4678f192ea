"""The stored state that one projection batch operates on.

Non-terminal runs are kept open, together with their jobs, host summaries and recent event keys.
Closed rows and the scheduler's tables are read only for keys missing from the open state.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.events import is_terminal
from runledger.operators import outside
from runledger.operators.dedup import (
    BLOCK_KEY,
    block_index,
    build_key_bitmaps,
    unseen_prefilter,
)
from runledger.operators.joins import (
    lookup_by_keys,
    semi_join,
    shuffle_if_large,
    join_state,
)
from runledger.operators.resolve import find_unknown_runs
from runledger.plans.incremental import PENDING_RUNS
from runledger.sources.batches import Batch, WriteResult
from runledger.sources.tables import Tables

EVENT_KEYS = "job_event_keys"
HOST_SUMMARIES = "job_host_summaries"
RUNS = "execution_runs"
JOBS = "unified_jobs"

# Maximum open key blocks below a run's cursor, which bounds the state of a run that never ends.
OPEN_BLOCK_LIMIT = 1024


def select_job_ids(runs: DataFrame) -> DataFrame:
    """Return the distinct job IDs of ``runs`` in an ``id`` column."""
    return runs.select(F.col("unified_job_id").alias("id")).distinct()


def _flag_open_blocks(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Add an ``open`` flag to each key block. The flag is null if the run is unknown."""
    cursor = F.coalesce("last_event_seq", F.lit(-(2**63)))
    run_cutoffs = runs.select(
        F.col("id").alias("execution_run_id"),
        is_terminal(F.col("state")).alias("ended"),
        (block_index(cursor) - OPEN_BLOCK_LIMIT).alias("horizon"),
    )
    is_open = ~F.col("ended") & (F.col("block") >= F.col("horizon"))
    joined = join_state(blocks, run_cutoffs, "execution_run_id", "block")
    return joined.select(*blocks.columns, is_open.alias("open"))


def read_seen_keys(batch: Batch, blocks: DataFrame) -> DataFrame:
    """Read applied event keys, covering at least the given ``blocks`` and all pending runs."""
    if not batch.has(RUNS):
        return batch.read(EVENT_KEYS)
    flagged_blocks = _flag_open_blocks(blocks, batch.open_rows(RUNS))
    closed_blocks = batch.keep(
        flagged_blocks.filter(~F.col("open").eqNullSafe(True)).drop("open")
    )
    open_keys = batch.open_rows(EVENT_KEYS)
    return (
        open_keys.union(batch.closed_rows(EVENT_KEYS, closed_blocks.rows))
        if closed_blocks.count
        else open_keys
    )


def filter_replayed_messages(
    batch: Batch, messages: DataFrame, max_arrival: int
) -> DataFrame:
    """Prefilter already logged messages with ``arrival <= max_arrival`` at scan time.

    Every key in that range is looked up, so no new message is dropped. All messages of unknown
    runs are retained.
    """
    unknown_runs = batch.open_rows(PENDING_RUNS)
    if batch.folder.tables[EVENT_KEYS].initial:
        # A legacy system may have logged events for runs that are unknown here.
        legacy_runs = find_unknown_runs(
            batch.open_rows(EVENT_KEYS), batch.open_rows(RUNS)
        )
        unknown_runs = batch.keep(unknown_runs.union(legacy_runs)).rows
    replay_candidates = messages.filter(F.col("arrival") <= max_arrival)
    blocks = batch.keep(
        build_key_bitmaps(replay_candidates, F.min("arrival").alias("arrival"))
    ).rows
    blocks = blocks.join(unknown_runs, "execution_run_id", "left_anti")
    maybe_unseen = unseen_prefilter(
        blocks, read_seen_keys(batch, blocks.select(*BLOCK_KEY)), max_arrival
    )
    pending_messages = batch.keep(
        semi_join(messages.filter(~maybe_unseen), unknown_runs)
    )
    return messages.filter(maybe_unseen).unionByName(pending_messages.rows)


def _build_working_set(
    batch: Batch,
    table: str,
    registry: DataFrame,
    missing_ids: DataFrame,
    lookup_ids: DataFrame,
) -> DataFrame:
    """Merge open rows and closed rows for ``missing_ids`` with registry rows for ``lookup_ids``."""
    stored_rows = batch.open_rows(table).union(batch.closed_rows(table, missing_ids))
    return batch.keep(
        outside.merge_registry(stored_rows, lookup_by_keys(registry, lookup_ids))
    ).rows


class WorkingSet(NamedTuple):
    """Open and requested runs, their jobs with all host summaries, and the open event keys."""

    runs: DataFrame
    jobs: DataFrame
    summaries: DataFrame
    keys: DataFrame

    @classmethod
    def load(
        cls,
        batch: Batch,
        tables: Tables,
        run_ids: DataFrame,
        job_ids: DataFrame | None = None,
        resync: bool = False,
    ) -> "WorkingSet":
        """Load the open state plus the rows matching the ``id`` in ``run_ids`` and ``job_ids``.

        With ``resync``, open rows are also merged with the scheduler's tables. The first batch
        loads those tables in full.
        """
        if not batch.has(RUNS):
            registered = map(outside.as_registered, (tables.runs, tables.jobs))
            return cls(*registered, batch.read(HOST_SUMMARIES), batch.read(EVENT_KEYS))
        open_state = cls(
            *map(batch.open_rows, (RUNS, JOBS, HOST_SUMMARIES, EVENT_KEYS))
        )
        open_run_ids = shuffle_if_large(open_state.runs.select("id"))
        missing_run_ids = batch.keep(
            run_ids.distinct().join(open_run_ids, "id", "left_anti")
        )
        if not missing_run_ids.count and job_ids is None and not resync:
            return open_state

        lookup_run_ids = (
            missing_run_ids.rows.union(open_state.runs.select("id"))
            if resync
            else missing_run_ids.rows
        )
        all_runs = _build_working_set(
            batch, RUNS, tables.runs, missing_run_ids.rows, lookup_run_ids
        )
        all_job_ids = (
            select_job_ids(all_runs)
            if job_ids is None
            else select_job_ids(all_runs).union(job_ids)
        )
        missing_job_ids = all_job_ids.join(
            shuffle_if_large(select_job_ids(open_state.runs)), "id", "left_anti"
        )
        return cls(
            all_runs,
            _build_working_set(
                batch,
                JOBS,
                tables.jobs,
                missing_job_ids,
                all_job_ids if resync else missing_job_ids,
            ),
            open_state.summaries.union(
                batch.closed_rows(
                    HOST_SUMMARIES, missing_job_ids.toDF("unified_job_id")
                )
            ),
            open_state.keys,
        )

    def writes(self, batch: Batch) -> list[Callable[[], WriteResult]]:
        """Return one callable per table that writes its rows, flagged as open or closed."""
        runs = self.runs.withColumn("open", ~is_terminal(F.col("state")))
        open_jobs = select_job_ids(runs.filter("open")).withColumn("open", F.lit(True))
        open_job_lookup = open_jobs.withColumnRenamed("id", "unified_job_id")
        summaries = join_state(
            self.summaries, open_job_lookup, "unified_job_id", "host_id"
        )
        flagged_tables = {
            RUNS: runs,
            JOBS: self.jobs.join(shuffle_if_large(open_jobs), "id", "left"),
            HOST_SUMMARIES: summaries,
            EVENT_KEYS: _flag_open_blocks(self.keys, self.runs).fillna({"open": True}),
        }
        return [
            partial(batch.write, table, df.fillna({"open": False}))
            for table, df in flagged_tables.items()
        ]
