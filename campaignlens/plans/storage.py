"""Writing report results to shared storage, per campaign, with resumable runs.

Every run writes its results and staged inputs into a folder of its own below
the output folder, so nothing of an earlier run, such as people who have asked
not to be contacted since, can show up in a later one. A run that was stopped
is taken up again by the next one with the same settings: within a run, an
empty marker file per finished campaign or report tells what to skip. A
finished run is never taken up; the newest one is the current result.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROGRESS_DIR = "_progress"
DONE_DIR = "_done"
STAGE_DIR = "_stage"
STARTED_RUNS, FINISHED_RUNS, ABANDONED_RUNS = "_runs/started", "_runs/finished", "_runs/abandoned"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and job output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a session whose executors live in this process (master ``local``) may
    go without: it gets a temporary folder. On a cluster, a machine-local
    folder would lose data with its executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if is_one_process(spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campaignlens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder to store job output")


def is_one_process(master: str) -> bool:
    """Whether a session with this master runs its tasks in the driver's own process."""
    return master == "local" or master.startswith("local[")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/campaignlens/{job}/{uuid.uuid4().hex}"


def fingerprint(settings: dict) -> str:
    """A stable short hash of the settings a result was computed with."""
    text = json.dumps(settings, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def write_partitioned(
    df: DataFrame, out: str, partition_col: str = "campaign_id", rebalance: bool = False
) -> None:
    """Replace the stored partitions present in ``df``; leave the others alone.

    With ``rebalance`` the rows are first grouped by partition value into
    evenly sized tasks (adaptive execution splits a large campaign and packs
    small ones), so each campaign is written as a few files rather than one
    file per task. Leave it off for rows already range-sorted for output.
    """
    if rebalance:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(out)
    )


def _located(spark: SparkSession, path: str) -> tuple:
    """A path with the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _markers(spark: SparkSession, folder: str) -> set[tuple[str, str]]:
    """Key and fingerprint of every marker in a folder, none where there is no folder."""
    files, place = _located(spark, folder)
    if not files.exists(place):
        return set()
    names = (status.getPath().getName() for status in files.listStatus(place))
    return {tuple(map(unquote, name.split("="))) for name in names}


def finished(spark: SparkSession, out: str, fp: str, folder: str = PROGRESS_DIR) -> set[str]:
    """Keys marked finished under ``out`` with settings fingerprint ``fp``."""
    return {key for key, settings in _markers(spark, f"{out}/{folder}") if settings == fp}


def mark_finished(spark: SparkSession, out: str, keys: Iterable, fp: str, folder: str = PROGRESS_DIR) -> None:
    """Leave an empty file per key, named for key and fingerprint: it is there or not, and needs no Spark job."""
    for key in keys:
        files, place = _located(spark, f"{out}/{folder}/{quote(str(key), safe='')}={quote(fp, safe='')}")
        files.create(place, True).close()


def _delete(spark: SparkSession, path: str) -> None:
    files, place = _located(spark, path)
    files.delete(place, True)


@dataclass
class StoredRun:
    """One run's folder below an output folder."""

    spark: SparkSession
    out: str
    name: str
    fingerprint: str
    staged: list[str] = field(default_factory=list)
    made_here: bool = False  # by this process, which may then delete it

    @property
    def path(self) -> str:
        return f"{self.out}/{self.name}"

    def finish(self) -> None:
        """Make this the current result and remove the inputs that this process staged for it."""
        mark_finished(self.spark, self.out, [self.name], self.fingerprint, FINISHED_RUNS)
        for path in self.staged:
            _delete(self.spark, path)
        self.staged.clear()

    def is_replaced(self) -> bool:
        """Whether this process made and finished the run and a newer one is finished too."""
        done = finished(self.spark, self.out, self.fingerprint, FINISHED_RUNS)
        return self.made_here and self.name in done and current_run(self.spark, self.out) != self.path

    def remove_if_replaced(self) -> None:
        """Delete the run's results if `is_replaced`, once."""
        if self.is_replaced():
            _delete(self.spark, self.path)
            self.made_here = False

    def abandon(self) -> None:
        """Let the next run start anew instead of taking this one up."""
        mark_finished(self.spark, self.out, [self.name], self.fingerprint, ABANDONED_RUNS)


def open_run(spark: SparkSession, out: str, settings: dict, resume: bool = True) -> StoredRun:
    """The newest unfinished run with these settings if ``resume``, else a new one."""
    fp = fingerprint(settings)
    if resume:
        over = finished(spark, out, fp, FINISHED_RUNS) | finished(spark, out, fp, ABANDONED_RUNS)
        if stopped := finished(spark, out, fp, STARTED_RUNS) - over:
            return StoredRun(spark, out, max(stopped), fp)
    name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    mark_finished(spark, out, [name], fp, STARTED_RUNS)
    return StoredRun(spark, out, name, fp, made_here=True)


def current_run(spark: SparkSession, out: str) -> str:
    """The folder of the newest finished run below ``out``, whatever its settings."""
    names = [name for name, _ in _markers(spark, f"{out}/{FINISHED_RUNS}")]
    if not names:
        raise FileNotFoundError(f"no finished run in {out}")
    return f"{out}/{max(names)}"


def replaced_runs(spark: SparkSession, out: str) -> list[str]:
    """Folders of finished runs below ``out`` that a newer one has replaced, for whoever looks after the storage to delete."""
    newest = current_run(spark, out)
    runs = sorted(f"{out}/{name}" for name, _ in _markers(spark, f"{out}/{FINISHED_RUNS}"))
    return [run for run in runs if run != newest]


def run_per_campaign(
    spark: SparkSession,
    compute: Callable[[list[int]], DataFrame],
    campaign_ids: list[int],
    run: StoredRun,
    batch_size: int | None = 20,
) -> list[int]:
    """Compute and store ``compute(batch)`` for batches of campaigns.

    ``compute`` returns rows with a ``campaign_id`` column for the listed
    campaigns only. Campaigns that the run has finished already are skipped.
    Returns the campaigns computed in this call.
    """
    done = {int(k) for k in finished(spark, run.path, run.fingerprint)}
    todo = [c for c in sorted(set(campaign_ids)) if c not in done]
    size = batch_size or max(len(todo), 1)
    for i in range(0, len(todo), size):
        batch = todo[i : i + size]
        write_partitioned(compute(batch), run.path)
        mark_finished(spark, run.path, batch, run.fingerprint)
    return todo


def stage(frames: dict[str, DataFrame], run: StoredRun) -> dict[str, DataFrame]:
    """Write each frame once below the run's folder, partitioned by campaign; read them back.

    Frames that the run staged before it was stopped are used again, so the
    source tables are not scanned twice. Reading back cuts the lineage: later
    batches filter a stage by campaign and read only those partitions.
    """
    ready_dir = f"{STAGE_DIR}/_ready"
    ready = finished(run.spark, run.path, run.fingerprint, ready_dir)
    written = []
    for name, df in frames.items():
        if name not in ready:
            path = f"{run.path}/{STAGE_DIR}/{name}"
            run.staged.append(path)
            write_partitioned(df, path, rebalance=True)
            written.append(name)
    mark_finished(run.spark, run.path, written, run.fingerprint, ready_dir)
    return {
        name: run.spark.read.schema(df.schema).parquet(f"{run.path}/{STAGE_DIR}/{name}").select(*df.columns)
        for name, df in frames.items()
    }


def read_partitioned(spark: SparkSession, out: str, schema: StructType, order: Iterable[str] = ()) -> DataFrame:
    """Read per-campaign results back in ``schema`` (column order included).

    The schema is given rather than inferred, so a run that stored no rows
    reads back as an empty result. With ``order`` the rows come by campaign and
    those columns, NULLs last, in however many files a campaign lies.
    """
    df = spark.read.schema(schema).option("basePath", out).parquet(out).select(*schema.fieldNames())
    return df.orderBy("campaign_id", *map(F.asc_nulls_last, order)) if order else df


def stored_steps(folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that stores a DataFrame in a new part of ``folder`` and returns it read back."""
    numbers = count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return keep
