"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local scratch space. Lineage cuts and published
tables live under the folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.deskroute.store.dir`` when a deployment wants published tables
elsewhere).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.deskroute.store.dir"

# Settings every desk job relies on: a fixed zone so timestamps without a zone
# are never shifted, adaptive execution for runtime re-planning and skew
# splitting, and Arrow for the few vectorised Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "deskroute",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings desk jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    # Ranks and lineage cuts write reliable checkpoints; let the context
    # remove those files once nothing references them.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; desk jobs need a shared folder "
                "for lineage cuts and published tables"
            )
        # A single-machine session has no shared storage to name: give it a
        # fresh folder of its own, the same one for the whole application.
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="deskroute-checkpoints-")
        configured = _LOCAL_ROOTS[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def store_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Folder for published desk tables.

    When ``tables_dir`` is given, the store is keyed by it so that jobs over
    different inputs never share versions.
    """
    base = spark.conf.get(STORE_CONF, None) or f"{shared_root(spark)}/deskroute-store"
    base = base.rstrip("/")
    if tables_dir is None:
        return base
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/{digest}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
