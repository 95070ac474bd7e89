"""Loading feed batches into the star model, one published snapshot per batch.

A batch runs its steps in order: the ten dimensions (parents first), then the
sales fact upsert. Before any table is written the batch is checked: it must
have rows, its values must fit the column rules and its dates and numbers must
be readable (the typed rows are written first, which evaluates every cast).
Each step writes its table, and the batch is published only when all steps
succeeded, so a failure leaves the previous snapshot as the readable state.

A stopped batch can be resumed from a named step: finished steps are read back
from their step records, never recomputed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators import facts as fx
from starbuild.operators.calendar import calendar
from starbuild.operators.conform import ConformanceError
from starbuild.operators.facts import FACT_SCHEMA, union_all
from starbuild.operators.scd2 import change_counts, current_rows, empty_dimension, resolve_parent, scd2_apply
from starbuild.operators.staging import FEED_COLUMNS, stage_sales
from starbuild.plans import sales_model as model
from starbuild.plans.conflicts import MemberConflict, first_conflict
from starbuild.plans.fact_table import RESOLVED, replace_rows
from starbuild.plans.landed import joined, land, staged_members
from starbuild.plans.store import AlreadyPublished, Attempt, Snapshot, SnapshotStore
from starbuild.session import file_fingerprint, work_path


class NoInputError(RuntimeError):
    """Nothing to load: the batch or the feed has no rows."""


class LateBatchError(RuntimeError):
    """The batch is not newer than the latest one loaded; a rebuild of all batches can fold it in."""


class StopRequested(RuntimeError):
    """Raised after the step named in ``stop_after`` to simulate an interruption."""

    def __init__(self, attempt_id: str, step: str):
        super().__init__(f"stopped after step {step} of attempt {attempt_id}")
        self.attempt_id = attempt_id
        self.step = step


class Handover:
    """The states that a batch hands to the next one, so that the next can start before the batch is published.

    ``dimensions`` is there once the batch's dimension tables are written, ``published``
    once the whole batch is. Whoever runs the batch passes its error on with :meth:`fail`.
    """

    def __init__(self) -> None:
        self.dimensions: Future[Snapshot] = Future()
        self.published: Future[Snapshot] = Future()

    def fail(self, error: BaseException) -> None:
        for state in (self.dimensions, self.published):
            if not state.done():
                state.set_exception(error)


def _dim(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    path = paths.get(name)
    spec = model.DIMENSION_BY_NAME[name]
    return spark.read.schema(spec.schema).parquet(path) if path else empty_dimension(spark, spec)


def _fact(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    path = paths.get(model.FACT_TABLE)
    return spark.read.schema(FACT_SCHEMA).parquet(path) if path else spark.createDataFrame([], FACT_SCHEMA)


def table_counts(spark: SparkSession, paths: dict[str, str], load_date: dt.date | None) -> DataFrame:
    """load_date, table_name, total_rows, current_rows for the ten dimensions and the fact."""
    frames = []
    for name in model.TABLES:
        if name == model.FACT_TABLE:
            t = _fact(spark, paths)
            agg = t.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("current_rows", F.col("total_rows"))
        else:
            t = _dim(spark, paths, name)
            agg = t.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_current")).alias("current_rows"))
        frames.append(agg.select(F.lit(load_date).cast("date").alias("load_date"), F.lit(name).alias("table_name"), "*"))
    return union_all(frames)


def load_batch(
    spark: SparkSession,
    store: SnapshotStore,
    batch: DataFrame,
    load_date: dt.date,
    *,
    stop_after: str | None = None,
    resume_attempt: str | None = None,
    from_step: str | None = None,
    audits: bool = True,
    refuse_variants: bool = False,
    base: Snapshot | None = None,
    before: Handover | None = None,
    after: Handover | None = None,
) -> Snapshot:
    """Apply one batch of landed feed rows on top of the store's latest snapshot, or of ``base``.

    If another load was published since the tables were read, this one is refused.
    ``batch`` holds the 21 feed columns (extra columns are ignored). Returns
    the published snapshot. Raises, leaving the store's latest snapshot as it
    was, on missing input, a load date that is not newer than the latest, broken
    column rules, unreadable values, row-id conflicts and, with
    ``refuse_variants``, two variants of one dimension key. ``stop_after`` interrupts the batch after that step (its outputs
    kept, nothing published); ``from_step`` continues the newest stopped
    attempt of the batch (or ``resume_attempt``), reusing the outputs of the
    steps before ``from_step``. With ``before``, the batch is checked and staged at once,
    its dimensions follow those of the batch before it, and its sales follow when that
    one is published; ``after`` gets the states that the next batch waits for.
    """
    from starbuild.plans.rebuild import dependency_levels, each_level, first_invalid_batch

    def newer(state: Snapshot) -> Snapshot:
        if state.load_date is not None and load_date <= state.load_date:
            raise LateBatchError(f"batch {load_date} is not newer than {state.load_date}, the latest one loaded")
        return state

    prev = newer(base or store.latest())
    if from_step and not resume_attempt:
        pending = store.pending_attempt(load_date)
        if pending is None:
            raise RuntimeError(f"no stopped attempt of batch {load_date} to resume from step {from_step}")
        resume_attempt = pending.id
    if resume_attempt:
        attempt = store.attempt(resume_attempt)
        start = model.STEPS.index(from_step) if from_step else 0
    else:
        attempt = store.new_attempt(load_date)
        start = 0

    raw = batch.select(*FEED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if raw.isEmpty():
            raise NoInputError(f"batch {load_date} has no rows")
        outputs: dict = {}
        if start == 0:
            # Checks before anything is written: column rules and every cast, in one pass.
            bad = first_invalid_batch(raw.withColumn("load_date", F.lit(load_date)))
            if bad is not None:
                raise ConformanceError(f"batch {load_date} breaks: {bad[1]}")
            conflict = first_conflict(raw.withColumn("load_date", F.lit(load_date))) if refuse_variants else None
            if conflict is not None:
                raise MemberConflict(f"batch {load_date} has {conflict[1]}")
            outputs["parts"] = land(attempt, raw.select(F.lit(load_date).alias("load_date"), "*"))
            outputs["stage_sales"] = attempt.write("stage_sales", stage_sales(raw))
            if before:
                prev = newer(before.dimensions.result())
            outputs["base"] = prev.seq
            attempt.finish_step("_staged", outputs)
        paths = dict(prev.tables)
        max_keys = dict(prev.max_keys)
        parts = {k: dict(v) for k, v in prev.parts.items()}
        audit_paths: dict[str, list[str]] = {}
        if start > 0:
            done = attempt.finished_step("_staged")
            if done is None:
                raise RuntimeError(f"attempt {attempt.id} has no staged rows to resume from")
            if done["base"] != prev.seq:
                raise RuntimeError(f"another batch was published since attempt {attempt.id} stopped; load the batch anew")
            outputs.update(done)
            for step in model.STEPS[:start]:
                rec = attempt.finished_step(step)
                if rec is None:
                    raise RuntimeError(f"attempt {attempt.id} did not finish step {step}")
                paths.update(rec["tables"])
                max_keys.update({k: int(v) for k, v in rec["max_keys"].items()})
                parts.update(rec.get("parts", {}))
                for kind, p in rec.get("audits", {}).items():
                    audit_paths.setdefault(kind, []).append(p)
        own = outputs["parts"]
        parts = joined(parts, own)
        typed_rows = spark.read.parquet(outputs["stage_sales"])
        if model.CALENDAR_TABLE not in paths:
            days = calendar(spark, model.CALENDAR_START, model.CALENDAR_END).coalesce(1)
            paths[model.CALENDAR_TABLE] = attempt.write(model.CALENDAR_TABLE, days)

        def run(step: str) -> dict:
            """One step from the tables of the steps it builds on; leaves a record of what it wrote."""
            step_audits: dict[str, list[DataFrame]] = {}
            done: dict = {"max_keys": {}, "parts": {}}
            if step == "sales":
                done["tables"], done["parts"] = _fact_step(
                    spark, paths, max_keys, parts, typed_rows, load_date, attempt, step_audits, audits
                )
            else:
                spec = model.DIMENSION_BY_NAME[step]
                staged = staged_members(spark, own, spec).drop("load_date")
                done["tables"], done["max_keys"] = _dimension_step(
                    spark, spec, staged, paths, max_keys, load_date, attempt, step_audits, audits
                )
            done["audits"] = {
                kind: attempt.write(f"audit_{kind}", union_all(frames).select(F.lit(load_date).alias("load_date"), "*"))
                for kind, frames in step_audits.items()
            }
            attempt.finish_step(step, done)
            return done

        def run_all(groups: list[list[str]]) -> None:
            for step, done in each_level(run, groups):
                paths.update(done["tables"])
                max_keys.update(done["max_keys"])
                parts.update(done["parts"])
                for kind, path in done["audits"].items():
                    audit_paths.setdefault(kind, []).append(path)
                if stop_after == step:
                    raise StopRequested(attempt.id, step)

        left = [step for step in model.STEPS[start:] if step != "sales"]
        if left:
            levels = [[step for step in level if step in left] for level in dependency_levels()]
            run_all([[step] for step in left] if stop_after else [level for level in levels if level])
        if after:
            after.dimensions.set_result(Snapshot(prev.seq + 1, load_date, dict(paths), dict(max_keys)))
        if before:
            prev = before.published.result()
            paths[model.FACT_TABLE] = prev.tables[model.FACT_TABLE]
            parts = joined(prev.parts, own)
        run_all([["sales"]])

        if audits:
            counts = table_counts(spark, paths, load_date)
            audit_paths.setdefault("table_counts", []).append(attempt.write("audit_table_counts", counts))
        snap = Snapshot(
            seq=prev.seq + 1,
            load_date=load_date,
            tables=paths,
            max_keys=max_keys,
            audits=audit_paths,
            parts=parts,
            dates=[*prev.dates, load_date.isoformat()],
        )
        store.publish(snap)
        if after:
            after.published.set_result(snap)
        return snap
    finally:
        raw.unpersist()


def _dimension_step(
    spark: SparkSession,
    spec,
    staged: DataFrame,
    paths: dict[str, str],
    max_keys: dict[str, int],
    load_date: dt.date,
    attempt: Attempt,
    step_audits: dict[str, list[DataFrame]],
    audits: bool,
) -> tuple[dict[str, str], dict[str, int]]:
    dim = _dim(spark, paths, spec.name)
    pspec = model.parent_spec(spec)
    parent = _dim(spark, paths, pspec.name) if pspec else None
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        resolved = resolve_parent(staged, spec, parent, pspec)
        if audits:
            counts = fx.counts_side_by_side([("staged_members", staged), ("resolved_members", resolved)])
            step_audits.setdefault("batch_members", []).append(counts.select(F.lit(spec.name).alias("dimension"), "*"))
            if spec.name in ("product", "customer"):
                change = change_counts(dim, resolved, staged, spec)
                step_audits.setdefault("change_metrics", []).append(change.select(F.lit(spec.name).alias("dimension"), "*"))
                relation = "product_subcategory" if spec.name == "product" else "customer_segment"
                names = staged.select(F.col(spec.parent.name_column).alias("parent_name")).distinct()
                orphans = names.join(
                    current_rows(parent).select(F.col(pspec.natural_key).alias("parent_name")), "parent_name", "left_anti"
                )
                step_audits.setdefault("fk_orphans", []).append(orphans.select(F.lit(relation).alias("relation"), "parent_name"))
            if spec.name == "product":
                dup = (
                    staged.groupBy("product_id")
                    .agg(F.count(F.lit(1)).alias("variants"))
                    .where("variants > 1")
                    .orderBy(F.desc("variants"), "product_id")
                    .limit(10)
                )
                step_audits.setdefault("duplicate_keys", []).append(dup)
        res = scd2_apply(dim, resolved, spec, load_date, max_keys.get(spec.name, 0))
        if res.inserted or res.expired or spec.name not in paths:
            return {spec.name: attempt.write(spec.name, res.table)}, {spec.name: res.max_key}
        return {}, {}
    finally:
        staged.unpersist()


def _fact_step(
    spark: SparkSession,
    paths: dict[str, str],
    max_keys: dict[str, int],
    parts: dict[str, dict[str, str]],
    typed: DataFrame,
    load_date: dt.date,
    attempt: Attempt,
    step_audits: dict[str, list[DataFrame]],
    audits: bool,
) -> tuple[dict[str, str], dict[str, dict[str, str]]]:
    """Resolve the batch's lines, check them, and upsert them into the fact table."""
    dims = {
        name: fx.for_lookup(_dim(spark, paths, name), max_keys.get(name, 0)) for name in ("customer", "product", "city", "ship_mode")
    }
    cal = (model.CALENDAR_START, model.CALENDAR_END)
    fact = _fact(spark, paths)
    resolved = fx.resolve_fact_keys(typed, dims, cal).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = fx.collapse(resolved).select(F.lit(load_date).alias("load_date"), "*")
        written = attempt.write(RESOLVED, lines)
        collapsed = spark.read.schema(FACT_SCHEMA).parquet(written)
        fx.check_no_conflicts(collapsed)
        if audits:
            step_audits.setdefault("fact_key_coverage", []).append(fx.key_coverage(typed, dims, cal))
            drop = fx.counts_side_by_side([("source_rows", typed), ("resolved_rows", resolved)])
            step_audits.setdefault("fact_dropoff", []).append(
                drop.withColumn("dropped_rows", F.col("source_rows") - F.col("resolved_rows"))
            )
            step_audits.setdefault("upsert_changes", []).append(fx.upsert_changes(fact, collapsed))
        path, new_parts = replace_rows(spark, attempt, parts, collapsed.select("row_id"), collapsed)
        new_parts[RESOLVED] = parts.get(RESOLVED, {}) | {load_date.isoformat(): written}
        if audits:
            step_audits.setdefault("fact_summary", []).append(fx.fact_summary(spark.read.parquet(path)))
        return {model.FACT_TABLE: path}, new_parts
    finally:
        resolved.unpersist()


def batch_dates(feed: DataFrame) -> list[dt.date]:
    """The load dates of a feed, ascending (one row per batch reaches the driver)."""
    return [r["load_date"] for r in feed.select("load_date").distinct().orderBy("load_date").collect()]


def load_all(
    spark: SparkSession, store: SnapshotStore, feed: DataFrame, dates: list[dt.date] | None = None, audits: bool = True
) -> list[Snapshot]:
    """Apply the feed's batches in load-date order, skipping those the tables already hold.

    A batch older than the latest one loaded, but not among them, raises :class:`LateBatchError`.
    """
    dates = dates if dates is not None else batch_dates(feed)
    if not dates:
        raise NoInputError("the feed has no rows")
    done = set(store.latest().dates)
    out = []
    for d in dates:
        if d.isoformat() in done:
            continue
        out.append(load_batch(spark, store, feed.where(F.col("load_date") == F.lit(d)), d, audits=audits))
    return out


def _code_version() -> str:
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(here)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:12]


def model_store(spark: SparkSession, *feed_paths: str) -> SnapshotStore:
    """The store holding the model of every batch of the feeds, built when missing.

    The store lives below the shared working folder under a name derived from
    the feed files (path, length, modification time) and this code, so every
    report over the same feed reads the same published tables instead of
    rebuilding them. The build is the one-pass rebuild, which publishes one
    snapshot equal to loading the batches in order. Setting the session
    option ``spark.starbuild.modelTag`` to a new value forces a separate build.
    """
    from starbuild.plans.rebuild import rebuild

    tag = spark.conf.get("spark.starbuild.modelTag", "") or ""
    files = "".join(file_fingerprint(spark, path) for path in feed_paths)
    ident = hashlib.sha1((files + _code_version() + tag).encode()).hexdigest()[:16]
    store = SnapshotStore(spark, work_path(spark, "starbuild-models", ident))
    if store.latest().seq == 0:
        try:
            rebuild(spark, store, spark.read.parquet(*feed_paths))
        except AlreadyPublished:
            pass  # another session published the same model first; its snapshot is used
    return store
