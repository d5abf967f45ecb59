"""Constants shared by every job and the session and work-folder helpers."""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import SparkSession

# The modelling span: 208 Mondays from the first week of 2014 to the last of 2017.
SPAN_START = _dt.date(2014, 1, 6)
SPAN_END = _dt.date(2017, 12, 25)
SPAN_WEEKS = 208

# Media channels as media_spend names them, and the weekly stack column that
# carries each channel's activity in the model.
CHANNEL_TERMS = {
    "national_tv_grp": "National TV",
    "magazine_grp": "Magazine",
    "paid_search": "Paid Search",
    "display_impressions": "Display",
    "facebook_impressions": "Facebook",
    "wechat": "Wechat",
}

# Saturation power per channel, the exponent of the response curves the
# budget optimiser uses; unlisted channels are linear.
CHANNEL_ALPHA = {
    "National TV": 0.60,
    "Display": 0.85,
    "Facebook": 0.85,
    "Magazine": 1.00,
    "Paid Search": 1.00,
    "Wechat": 0.85,
}


def session_defaults() -> dict[str, str]:
    """Settings every job assumes: UTC dates, AQE on, no UI server."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mixweek", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized to the data (roughly input bytes / 128 MB); AQE coalesces small
    partitions afterwards.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = session_defaults()
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    On a cluster, jobs never fall back to a machine-local folder: without a
    configured shared folder they stop with an error. Only a ``local``
    master gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for work tables")
        # A single-machine session has no cluster; a private folder on this
        # machine is then the shared folder.
        root = tempfile.mkdtemp(prefix="mixweek-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return str(root).rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/mixweek/{job}/{uuid.uuid4().hex}"


def pickle_by_value(*modules) -> None:
    """Send these modules' functions to Python workers by value.

    Grouped-map functions then run on executors whose Python path does not
    include this package, without shipping files to every node.
    """
    from pyspark import cloudpickle
    for module in modules:
        if module.__name__ not in _BY_VALUE:
            cloudpickle.register_pickle_by_value(module)
            _BY_VALUE.add(module.__name__)


_BY_VALUE: set[str] = set()


# Folders of the work tables stored inside the innermost ``work_tables`` block.
_STORED: ContextVar[list[str] | None] = ContextVar("stored_work_tables", default=None)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as its functions take it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _work_folder(spark: SparkSession) -> str:
    """A new folder that is removed with the application, or at the end of the ``work_tables`` block."""
    folder = new_work_dir(spark, "stage")
    files, made = _file_system(spark, folder)
    files.mkdirs(made)
    files.deleteOnExit(made)
    if _STORED.get() is not None:
        _STORED.get().append(folder)
    return folder


def cut_lineage(df, name: str = "table"):
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used where one small intermediate (the weekly stack, a model fit) feeds
    several branches of a plan: it is computed once, written once as
    Parquet, and a lost executor re-reads it instead of recomputing the
    feeds behind it. (``Dataset.checkpoint`` would compute the plan twice.)

    The copy belongs to the application that stored it and is removed when
    that ends, or at the end of the ``work_tables`` block around the call.
    """
    path = f"{_work_folder(df.sparkSession)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_result(spark: SparkSession, build: Callable, name: str = "table"):
    """Store the DataFrame that ``build`` returns, as ``cut_lineage`` does, and remove the work tables behind it."""
    path = f"{_work_folder(spark)}/{name}"
    with work_tables(spark):
        build().write.parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def work_tables(spark: SparkSession):
    """Remove the tables that ``cut_lineage`` stores in this block when it ends, also by an error.

    For jobs that write their result inside the block: nothing reads the
    intermediate tables after that. Results and other folders stay.
    """
    stored: list[str] = []
    token = _STORED.set(stored)
    try:
        yield
    finally:
        _STORED.reset(token)
        for folder in stored:
            files, made = _file_system(spark, folder)
            files.delete(made, True)
