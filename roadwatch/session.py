"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Applications whose executors already have this package.
_shared_with: set[str] = set()


def build_session(master: str | None = None, app_name: str = "roadwatch",
                  shuffle_partitions: int | None = None, ui: bool = False,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and partition counts at run time, skew-join
    splitting absorbs hot keys (one long road closure can own a large share of the
    store), and the session time zone is UTC because every hour of day in the reports
    is a UTC hour.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "true" if ui else "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Hours of day and ISO texts are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_names(spark: SparkSession) -> None:
    """JSON objects may name a member twice, and the last one counts; make variants agree."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When a local session has none, as in a test, a fresh private folder is created and
    registered as the checkpoint folder, so that later calls agree. On a cluster that folder
    would lie on one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        return found
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="roadwatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job inside the shared folder."""
    return join(shared_dir(spark), "roadwatch-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it, once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _shared_with:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="roadwatch-code-"), os.path.basename(package))
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shared_with.add(sc.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
