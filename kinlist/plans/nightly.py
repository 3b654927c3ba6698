"""The nightly job: read a run date's extracts, build recommendation lists and publish them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlist.operators import cleaning
from kinlist.operators.segments import WORK_ITEM_KEY
from kinlist.plans.inputs import Inputs
from kinlist.plans.intake import UsageIngestion
from kinlist.plans.serving import Serving
from kinlist.runtime import (
    checkpoint,
    create_literal_df,
    materialize_lookup,
    run_concurrently,
)
from kinlist.settings import GRADES, AlsParams, ServingRules
from kinlist.sources import published
from kinlist.sources.extracts import open_extracts
from kinlist.sources.layout import MULTI_LINE_EXTRACTS, RunFolders
from kinlist.sources.run_log import RunLog


class NightlyRun:
    """One attempt at publishing a run date.

    The constructor writes the start marker and aggregates the usage extract in a single pass. It
    uses the result to count rejected rows, find users' latest items and train models concurrently.

    Args:
        folders: The base folder and the run date.
        rules: Eligibility rules for users and constraints on list contents.
        item_vectors: Stored (segment_id, item_id, features) rows to serve from. If omitted,
            one model per segment is trained with ``params``.
        inputs: Tables to use instead of the run date's CSV extracts.
        chosen: Segment filter that overrides the default eligibility filter; see ``Serving``.
        resume: Skip work items completed by earlier attempts and process the rest.
        redo: Reprocess the selected segments and preserve all others. If neither this nor
            ``resume`` is set, the run date restarts from scratch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: RunFolders,
        *,
        rules: ServingRules = ServingRules(),
        params: AlsParams = AlsParams(),
        item_vectors: DataFrame | None = None,
        inputs: Inputs | None = None,
        chosen: Column | None = None,
        resume: bool = False,
        redo: bool = False,
    ):
        self.folders = folders
        self.log = RunLog(spark, folders)
        self.attempt = (
            self.log.start_next_attempt() if resume or redo else self.log.start_over()
        )
        self._redo = redo
        get_vectors = partial(self._item_vectors, item_vectors, params)
        if inputs is None:
            ingestion = self._take_in(spark, rules, chosen, trains=item_vectors is None)
            self._latest = self.serving.latest
            self._vectors, _ = run_concurrently(
                spark, get_vectors, partial(self._account, ingestion)
            )
        else:
            self.serving = Serving(inputs, rules, chosen)
            checkpoint_latest = partial(checkpoint, self.serving.latest)
            self._vectors, self._latest = run_concurrently(
                spark, get_vectors, checkpoint_latest
            )

    def pending(self) -> DataFrame:
        """Return the work items not marked complete in the run log."""
        if not self.log.has("completed"):
            return self.serving.work_items
        completed = self.log.completed()
        if self._redo:
            completed = completed.filter(F.col("attempt") == self.attempt)
        return materialize_lookup(
            self.serving.work_items.join(completed, WORK_ITEM_KEY, "left_anti")
        )

    def next_wave(self, size: int) -> DataFrame:
        """Return the first ``size`` pending work items, ordered by segment and grade."""
        return materialize_lookup(self.pending().orderBy(*WORK_ITEM_KEY).limit(size))

    def publish(self, work_items: DataFrame, replaced: DataFrame | None = None) -> None:
        """Write the lists for the given pending ``work_items``, and only then mark them complete.

        Partial output left in their folders by an interrupted attempt is overwritten. The first
        write of a full nightly run also clears the output of any previous run.

        Args:
            replaced: The work items whose output to overwrite, if a superset of ``work_items``.
        """
        batch = self.serving.only(work_items)
        lists = batch.lists(
            batch.starts(self._latest), ranking=batch.similarity(self._vectors)
        )
        if self._redo or self.log.has("completed"):
            replaced = work_items if replaced is None else replaced
            published.write_work_items(lists, batch.audience, replaced, self.folders)
        else:
            published.write_all_lists(lists, batch.audience, self.folders)
        self.log.record_completed(self.attempt, work_items)

    def complete(self, wave_size: int | None = None) -> None:
        """Publish all pending work items, then write the finish marker.

        Args:
            wave_size: Publish work items in batches of this size instead of all at once, so an
                interruption loses at most one batch of output.
        """
        if wave_size is not None:
            if wave_size < 1:
                raise ValueError(f"wave_size must be at least 1, got {wave_size}")
            for _ in range((self.pending().count() - 1) // wave_size):
                self.publish(self.next_wave(wave_size))
        self.publish(self.pending())
        self.log.finish(self.attempt)

    def _take_in(
        self,
        spark: SparkSession,
        rules: ServingRules,
        chosen: Column | None,
        trains: bool,
    ) -> UsageIngestion:
        """Aggregate the usage extract while parsing the segment map, which most steps need."""
        extracts = open_extracts(spark, self.folders)
        inputs = Inputs(lambda table: extracts[table].rows)

        def prepare_serving() -> None:
            memberships = checkpoint(inputs.memberships)
            self.serving = Serving(
                inputs.replace(memberships=memberships), rules, chosen
            )
            self.serving.prepare()

        ingest_usage = partial(
            UsageIngestion, extracts, rules.passed_first, per_item=trains
        )
        ingestion, _ = run_concurrently(spark, ingest_usage, prepare_serving)
        self.serving.inputs = self.serving.inputs.replace(usage=ingestion.usage)
        return ingestion

    def _account(self, ingestion: UsageIngestion) -> None:
        self.log.record_rejected(self.attempt, ingestion.account(self.folders))

    def _item_vectors(
        self, stored_vectors: DataFrame | None, params: AlsParams
    ) -> DataFrame:
        self.serving.prepare()
        if stored_vectors is None:
            return self.serving.only(self.pending()).train_items(params)
        return cleaning.clean_vectors(stored_vectors, self.serving.rules.vector_width)


def run_nightly(
    spark: SparkSession,
    base: str,
    run_date: str,
    wave_size: int | None = None,
    multi_line: tuple[str, ...] = MULTI_LINE_EXTRACTS,
    **options,
) -> DataFrame:
    """Publish the lists for ``run_date`` under ``base`` and return the rows written.

    ``options`` are passed to ``NightlyRun``.
    """
    folders = RunFolders(base, run_date, multi_line)
    NightlyRun(spark, folders, **options).complete(wave_size)
    return published.read_lists(spark, folders)


def rerun_segment(
    spark: SparkSession,
    base: str,
    run_date: str,
    segment_id: str,
    list_length: int,
    rules: ServingRules = ServingRules(),
    inputs: Inputs | None = None,
    multi_line: tuple[str, ...] = MULTI_LINE_EXTRACTS,
    **options,
) -> None:
    """Overwrite one segment's published lists for all grades, leaving other segments unchanged.

    The segment does not have to be eligible. ``options`` are passed to ``NightlyRun``.
    """
    folders = RunFolders(base, run_date, multi_line)
    inputs = inputs or Inputs.from_extracts(spark, folders)
    segment_filter = F.col("segment_id") == segment_id
    run = NightlyRun(
        spark,
        folders,
        rules=replace(rules, list_length=list_length),
        inputs=inputs.for_members(inputs.members.filter(segment_filter)),
        chosen=segment_filter,
        redo=True,
        **options,
    )
    all_segment_grades = create_literal_df(
        spark, [(segment_id, grade) for grade in GRADES], "segment_id string, grade int"
    )
    run.publish(run.serving.work_items, replaced=all_segment_grades)


def publish_largest_segments(
    spark: SparkSession,
    base: str,
    run_date: str,
    multi_line: tuple[str, ...] = MULTI_LINE_EXTRACTS,
    **options,
) -> DataFrame:
    """Publish the largest segments, which the nightly run skips, and return the rows written.

    They are added to the run date's existing output. The finish marker still reflects only the
    regular nightly run. ``options`` are passed to ``NightlyRun``.
    """
    folders = RunFolders(base, run_date, multi_line)
    run = NightlyRun(spark, folders, chosen=F.col("is_largest"), redo=True, **options)
    run.publish(run.serving.work_items)
    return run.serving.served(published.read_lists(spark, folders))


def read_completed_lists(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Read the published rows of completed work items. Safe to call after an interrupted run."""
    log = RunLog(spark, folders)
    if not log.has("completed"):
        return create_literal_df(spark, [], published.LIST_SCHEMA)
    completed = materialize_lookup(log.completed())
    return published.read_lists(spark, folders).join(
        completed, WORK_ITEM_KEY, "left_semi"
    )


def summarize_output(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """Return output statistics for each completed work item, with the attempt that wrote it."""
    totals = (
        published.read_lists(spark, folders)
        .groupBy(*WORK_ITEM_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("max(reco_rank) AS max_rank"),
            F.expr("sum(reco_value) AS value_sum"),
        )
    )
    return (
        RunLog(spark, folders).completed().join(totals, WORK_ITEM_KEY, "left").fillna(0)
    )
