"""Incremental maintenance of the behaviour features over a streaming log.

The log is read with Structured Streaming (file source, any number of
micro-batches).  Every micro-batch is folded into a mergeable state table
keyed by (user, merchant, item, category, brand) holding row and action
counts and the earliest and latest time of day.  Every exact feature of the
three grains -- including the distinct counts -- follows from that table,
so after each batch only the users, merchants and pairs the batch touched
are recomputed and upserted into the output tables.  Behaviour histories
keep, per user, the first 500 rows in log order (file path, then row index).

Exactly once: Spark's checkpoint re-runs an unfinished batch with the same
batch id after a stop or a failure.  All tables are written as versions
named by the batch id and each version is built from the previous batch's
version, so a re-run overwrites its own version and never counts a row
twice.  State and outputs live under a work folder on shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.operators import cleaning, profiles
from loyalty.operators.histories import HISTORY_LENGTH, pad, shift_actions
from loyalty.plans.features import attach_profiles

GRAINS = {"user": ["user_id"], "merchant": ["merchant_id"], "pair": ["user_id", "merchant_id"]}


def _batch_events(batch: DataFrame, timed: bool = True) -> DataFrame:
    """A batch of typed log rows as events.

    Times are read only if ``timed``, so that unreadable ones fail no output that
    has no use for them.
    """
    if timed:
        return profiles.events(cleaning.clean_log(batch))
    no_time = F.lit(None).cast("string")
    return profiles.events(cleaning.clean_log(batch.withColumn("time_stamp", no_time)))


def grain_features(rows: DataFrame, grain: str, negatives: DataFrame | None = None) -> DataFrame:
    """The profile of one grain from events."""
    if grain == "merchant":
        return profiles.merchant_profile(rows, negatives)
    rows = rows.repartition(*GRAINS[grain])
    return profiles.user_profile(rows) if grain == "user" else profiles.pair_profile(rows)


def _version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version:012d}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    """Highest complete version of table ``name`` under ``root``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    versions = []
    for status in fs.listStatus(base):
        nm = status.getPath().getName()
        if nm.startswith("v=") and _exists(spark, f"{root.rstrip('/')}/{name}/{nm}"):
            versions.append(int(nm[2:]))
    return max(versions) if versions else None


@dataclass
class FeatureStream:
    """Streaming maintenance of features under ``work_dir`` (shared storage).

    ``outputs`` chooses the maintained tables among ``user``, ``merchant``,
    ``pair``, ``history`` and ``matrix``.  ``pair_samples`` (for the merchant
    negatives) and the candidate tables are static DataFrames.
    """

    spark: SparkSession
    work_dir: str
    outputs: tuple[str, ...] = ("user", "merchant", "pair")
    pair_samples: DataFrame | None = None
    candidates: DataFrame | None = None
    history_length: int = HISTORY_LENGTH

    # ---------------------------------------------------------------- io
    def _read(self, name: str, version: int) -> DataFrame | None:
        if version < 0:
            return None
        path = _version_path(self.work_dir, name, version)
        if not _exists(self.spark, path):
            return self._read(name, version - 1)
        return self.spark.read.parquet(path)

    def _write(self, df: DataFrame, name: str, version: int) -> None:
        df.write.mode("overwrite").parquet(_version_path(self.work_dir, name, version))

    def table(self, name: str) -> DataFrame:
        """The latest complete version of an output table."""
        v = latest_version(self.spark, self.work_dir, name)
        if v is None:
            raise ValueError(f"no version of {name} under {self.work_dir}")
        return self.spark.read.parquet(_version_path(self.work_dir, name, v))

    @staticmethod
    def _upsert(prev: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
        if prev is None:
            return fresh
        return prev.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)

    # ------------------------------------------------------------ batches
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of typed log rows (with ``_order``) into the tables."""
        batch = batch.persist()
        prev = batch_id - 1
        needs_fine = any(o in self.outputs for o in ("user", "merchant", "pair", "matrix"))
        if needs_fine:
            fresh = _batch_events(batch, timed=bool({"user", "pair", "matrix"} & set(self.outputs)))
            old = self._read("state", prev)
            state = profiles.fold(fresh if old is None else old.unionByName(fresh))
            self._write(state, "state", batch_id)
            state = self._read("state", batch_id)
            negatives = profiles.negative_samples(self.pair_samples) if self.pair_samples is not None else None
            touched = batch.select("user_id", F.col("seller_id").alias("merchant_id")).distinct().persist()
            for grain, keys in GRAINS.items():
                if grain not in self.outputs and "matrix" not in self.outputs:
                    continue
                # The first batch touches everything in the state.
                rows = state if old is None else state.join(touched.select(*keys).distinct(), keys, "left_semi")
                feats = grain_features(rows, grain, negatives)
                self._write(self._upsert(self._read(grain, prev), feats, keys), grain, batch_id)
            if "matrix" in self.outputs:
                self._update_matrix(touched, batch_id, prev)
            touched.unpersist()
        if "history" in self.outputs:
            self._update_history(batch, batch_id, prev)
        batch.unpersist()

    def _update_matrix(self, touched: DataFrame, batch_id: int, prev: int) -> None:
        cands = self.candidates
        users = touched.select("user_id").distinct()
        merchants = touched.select("merchant_id").distinct()
        hit = cands.join(users, "user_id", "left_semi").unionByName(
            cands.join(merchants, "merchant_id", "left_semi")
        ).dropDuplicates(["row_id"])
        u, m, pr = (self._read(g, batch_id) for g in ("user", "merchant", "pair"))
        fresh = attach_profiles(hit, u, m, pr)
        old = self._read("matrix", prev)
        if old is None:
            # First batch: every candidate gets a row (zeros until its rows arrive).
            untouched = cands.join(fresh.select("row_id"), "row_id", "left_anti")
            nothing = (p.where(F.lit(False)) for p in (u, m, pr))
            old = attach_profiles(untouched, *nothing)
        self._write(self._upsert(old, fresh, ["row_id"]), "matrix", batch_id)

    def _update_history(self, batch: DataFrame, batch_id: int, prev: int) -> None:
        action = shift_actions(F.col("action_type")).alias("a")
        rows = batch.select("user_id", F.col("_order").alias("o"), F.col("seller_id").alias("s"), action)
        old = self._read("history_state", prev)
        users = rows.select("user_id").distinct()
        if old is not None:
            rows = old.join(users, "user_id", "left_semi").select("user_id", F.inline("actions")).unionByName(rows)
        w = Window.partitionBy("user_id").orderBy("o")
        kept = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= self.history_length)
        # Collected where the ranking left them, so that the state needs no further shuffle.
        fresh = kept.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("o", "s", "a"))).alias("actions"))
        self._write(self._upsert(old, fresh, ["user_id"]), "history_state", batch_id)
        state = self._read("history_state", batch_id)
        arrays = state.select(
            "user_id",
            pad(F.col("actions").getField("s").cast("array<int>"), self.history_length).alias("hist_seller_id"),
            pad(F.col("actions").getField("a").cast("array<int>"), self.history_length).alias("hist_action_type"),
        )
        self._write(arrays, "history", batch_id)

    # --------------------------------------------------------------- run
    def run(self, log_path: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Stream ``log_path`` (a folder or glob of Parquet files) through the tables."""
        reader = self.spark.readStream.schema(schemas.USER_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(log_path)
        typed = raw.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.USER_LOG.fields],
            F.struct(
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.row_index").alias("row"),
            ).alias("_order"),
        )
        writer = typed.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.work_dir.rstrip('/')}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
