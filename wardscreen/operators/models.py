"""The three domain anomaly models: training sets, imputation, scaling, forests, scores.

Each domain model is median imputation, standard scaling and an isolation forest fitted on the
cohort's training matrix. Everything collected to Spark's driver is bounded by the model size: per
feature statistics, a sample pool of at most ``trees * 256`` rows and the forest's nodes.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardscreen.functions.quantiles import approx_quantiles, exact_quantiles
from wardscreen.operators import prescriptions as rx, transfers as tr, vitals
from wardscreen.operators.forest import Forest, grow_trees
from wardscreen.session import run_folder, ship_package
from wardscreen.sources.tables import path_exists
from wardscreen.sources.writes import write_and_read

DOMAINS = ["vital_signs", "prescriptions", "transfers"]
DOMAIN_FEATURES = {
    "vital_signs": vitals.VITAL_FEATURES,
    "prescriptions": rx.PRESCRIPTION_FEATURES,
    "transfers": tr.TRANSFER_FEATURES,
}
TRAINING_KEYS = {
    "vital_signs": ["subject_id", "hadm_id", "stay_id", "charttime"],
    "prescriptions": ["subject_id", "hadm_id", "day"],
    "transfers": ["subject_id", "hadm_id"],
}
WIDTH = 8
MATRIX_COLUMNS = [f"f{i}" for i in range(1, WIDTH + 1)]
TREES = 200
SEED = 42
MAX_SAMPLE = 256
CONTAMINATION = 0.08
MODEL_VERSION = "forest-1"


@dataclass
class DomainModel:
    domain: str
    version: str
    training_rows: int
    trees: int
    seed: int
    sample_size: int
    offset: float
    features: list[str]          # used features, model order
    positions: list[int]         # their positions in the domain's feature list
    medians: list[float]
    means: list[float]
    stds: list[float]
    scales: list[float]
    nodes: list[tuple]           # (tree_id, node_id, feature, split, left, right, size, value)
    count_route_changes: bool = False

    def forest(self) -> Forest:
        return Forest.from_nodes([(t, i, f, s, lft, rgt, v) for t, i, f, s, lft, rgt, _, v in self.nodes],
                                 self.sample_size)


# ---------------------------------------------------------------- training sets

def training_sets(chartevents: DataFrame, prescriptions: DataFrame, transfers: DataFrame,
                  count_route_changes: bool = False) -> dict[str, DataFrame]:
    pivot = vitals.vital_pivot(vitals.vital_observations(chartevents))
    return {
        "vital_signs": vitals.vital_training_features(pivot),
        "prescriptions": rx.daily_prescription_features(prescriptions, count_route_changes),
        "transfers": tr.admission_transfer_features(transfers),
    }


def aligned_features(domain: str) -> list[Column]:
    """The domain's features as ``f1..f8`` in model order; columns that it does not fill are null."""
    feats = DOMAIN_FEATURES[domain]
    cols = [F.col(f).cast("double").alias(MATRIX_COLUMNS[i]) for i, f in enumerate(feats)]
    return cols + [F.lit(None).cast("double").alias(c) for c in MATRIX_COLUMNS[len(feats):]]


def training_matrix(domain: str, training: DataFrame) -> DataFrame:
    """``domain, entity_key, f1..f8``: the training features in model order, keys folded to text."""
    keys = TRAINING_KEYS[domain]
    entity_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return training.select(F.lit(domain).alias("domain"), entity_key.alias("entity_key"), *aligned_features(domain))


def _long_features(sets: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for domain, df in sets.items():
        feats = DOMAIN_FEATURES[domain]
        wide = df.select(*[F.col(f).cast("double").alias(f) for f in feats])
        parts.append(wide.unpivot([], feats, "feature", "value").select(
            F.lit(domain).alias("domain"), "feature", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_list(spark: SparkSession) -> DataFrame:
    """``domain, ordinal, feature`` of every feature that the models know."""
    rows = [(d, i, f) for d in DOMAINS for i, f in enumerate(DOMAIN_FEATURES[d])]
    return spark.createDataFrame(rows, "domain string, ordinal int, feature string")


def written_sets(sets: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the training sets under ``folder``, side by side, and read them back, cutting their lineage."""
    with ThreadPoolExecutor(max_workers=len(sets)) as threads:
        tables = threads.map(lambda domain: write_and_read(sets[domain], f"{folder}/{domain}"), sets)
        return dict(zip(sets, tables))


def training_medians(sets: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """``domain, feature, median, non_null_rows`` for every feature of every domain.

    Exact medians read the sets several times: pass :func:`written_sets`.
    """
    spark = next(iter(sets.values())).sparkSession
    long, by = _long_features(sets), ["domain", "feature"]
    q = (approx_quantiles(long, by, "value", [0.5]) if approximate
         else exact_quantiles(long, by, "value", [0.5], written=True))
    q = q.select("domain", "feature", F.col("quantile").alias("median"), F.col("n").alias("non_null_rows"))
    return (feature_list(spark).join(F.broadcast(q), ["domain", "feature"], "left")
            .select("domain", "feature", "median",
                    F.coalesce("non_null_rows", F.lit(0)).cast("long").alias("non_null_rows"), "ordinal"))


# ---------------------------------------------------------------- fitting

def _grow(spark: SparkSession, pool: np.ndarray, sample_size: int, trees: int, seed: int) -> list[tuple]:
    ship_package(spark)
    pool_bc = spark.sparkContext.broadcast(pool)
    schema = ("tree_id int, node_id int, feature int, split double, left int, right int, size long, "
              "value double")

    def grow(batches):
        for batch in batches:
            out = []
            for t, nodes in grow_trees(pool_bc.value, batch["id"].tolist(), sample_size, trees, seed):
                k = len(nodes["feature"])
                out.append(pd.DataFrame({"tree_id": np.full(k, t, dtype=np.int32),
                                         "node_id": np.arange(k, dtype=np.int32),
                                         "feature": nodes["feature"], "split": nodes["split"],
                                         "left": nodes["left"], "right": nodes["right"],
                                         "size": nodes["size"], "value": nodes["value"]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    slices = max(1, min(trees, spark.sparkContext.defaultParallelism))
    rows = spark.range(0, trees, numPartitions=slices).mapInPandas(grow, schema).collect()
    pool_bc.unpersist()
    return sorted((r.tree_id, r.node_id, r.feature, r.split, r.left, r.right, r.size, r.value) for r in rows)


def _hash_pool(hashed: DataFrame, keys: list[str], values: list, n: int, size: int) -> list:
    """The ``size`` rows with the lowest ``_h`` (ties broken by the keys), sorted.

    A global top-k would gather every partition's top ``size`` rows in one place. The hash is
    uniform, so only rows below a threshold that about twice ``size`` rows pass are ranked; if
    fewer than ``size`` pass, the threshold doubles. The result equals the global top-k.
    """
    share = 1.0 if size >= n else min(1.0, 2.0 * size / n)
    while True:
        if share >= 1.0:
            candidates = hashed
        else:
            threshold = int(-(2 ** 63) + share * 2 ** 64)
            candidates = hashed.where(F.col("_h") < F.lit(threshold))
        rows = candidates.orderBy("_h", *keys).limit(size).select("_h", *keys, *values).collect()
        if len(rows) == size or share >= 1.0:
            break
        share = min(1.0, share * 2)
    rows.sort(key=lambda r: tuple((v is None, v) for v in r[: 1 + len(keys)]))
    return rows


def _fit_domain(domain: str, df: DataFrame, n: int, meds: dict, version: str, seed: int, trees: int,
                count_route_changes: bool) -> DomainModel:
    """Scaling statistics, the hash-chosen sample pool and the grown forest of one domain."""
    spark = df.sparkSession
    feats = DOMAIN_FEATURES[domain]
    used = [f for f in feats if meds.get(f) is not None]
    imputed = {f: F.coalesce(F.col(f).cast("double"), F.lit(meds[f])) for f in used}
    stats = df.agg(*[F.avg(e).alias(f"m_{f}") for f, e in imputed.items()],
                   *[F.stddev_pop(e).alias(f"s_{f}") for f, e in imputed.items()]).first()
    means = [float(stats[f"m_{f}"]) for f in used]
    stds = [float(stats[f"s_{f}"]) for f in used]
    scales = [s if s > 0 else 1.0 for s in stds]
    sample_size = min(MAX_SAMPLE, n)
    keys = TRAINING_KEYS[domain]
    scaled = [((imputed[f] - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(used, means, scales)]
    pool_rows = _hash_pool(df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])),
                           keys, scaled, n, min(n, trees * sample_size))
    pool = np.array([[r[f] for f in used] for r in pool_rows], dtype=float).reshape(len(pool_rows), len(used))
    nodes = _grow(spark, pool, sample_size, trees, seed)
    return DomainModel(domain, version, n, trees, seed, sample_size, 0.0, used, [feats.index(f) for f in used],
                       [meds[f] for f in used], means, stds, scales, nodes, count_route_changes)


def fit_models(sets: dict[str, DataFrame], version: str = MODEL_VERSION, seed: int = SEED, trees: int = TREES,
               contamination: float = CONTAMINATION, staging: str | None = None,
               count_route_changes: bool = False) -> dict[str, DomainModel]:
    """Fit the three domain models. An empty training set fails the fit.

    The domains are independent, so their Spark jobs are submitted from one thread each and
    share the cluster; every step inside a domain is itself a distributed job. The training sets and their
    raw scores are written under ``staging``, by default a new folder of the shared storage.
    """
    spark = next(iter(sets.values())).sparkSession
    ship_package(spark)
    domains = [d for d in DOMAINS if d in sets]
    staging = staging or run_folder(spark, "fit")
    sets = written_sets({d: sets[d] for d in domains}, staging)
    with ThreadPoolExecutor(max_workers=len(domains)) as threads:
        counts = dict(zip(domains, threads.map(lambda d: sets[d].count(), domains)))
    empty = [d for d, n in counts.items() if n == 0]
    if empty:
        raise ValueError(f"empty training set for {', '.join(empty)}")

    med_rows = training_medians(sets).collect()

    def fit(domain: str) -> DomainModel:
        meds = {r.feature: r.median for r in med_rows if r.domain == domain}
        return _fit_domain(domain, sets[domain], counts[domain], meds, version, seed, trees, count_route_changes)

    with ThreadPoolExecutor(max_workers=len(domains)) as threads:
        models = dict(zip(domains, threads.map(fit, domains)))

    raw = None
    for domain in domains:
        part = score_matrix(training_matrix(domain, sets[domain]), {domain: models[domain]}, id_cols=["entity_key"])
        raw = part if raw is None else raw.unionByName(part)
    # Scored once: the quantile search reads the scores several times.
    raw = write_and_read(raw, f"{staging}/training_scores")
    offsets = exact_quantiles(raw, ["domain"], "raw_score", [contamination], written=True).collect()
    for r in offsets:
        models[r.domain].offset = float(r.quantile)
    return models


# ---------------------------------------------------------------- scoring

def score_matrix(matrix: DataFrame, models: dict[str, DomainModel], id_cols: list[str]) -> DataFrame:
    """Raw isolation scores of an aligned matrix (``domain``, ``id_cols``, ``f1..f8``).

    Imputation, scaling and the tree walk run in one Arrow-batched Python step per partition with
    the models broadcast; rows of a domain without a model give no output.
    """
    spark = matrix.sparkSession
    ship_package(spark)
    payload = {d: (np.array(m.positions, dtype=int), np.array(m.medians), np.array(m.means),
                   np.array(m.scales), m.forest()) for d, m in models.items()}
    bc = spark.sparkContext.broadcast(payload)
    passthrough = [f for f in matrix.schema.fields if f.name in ["domain", *id_cols]]
    schema = T.StructType(passthrough + [T.StructField("raw_score", T.DoubleType(), False)])

    def score(batches):
        models_local = bc.value
        for batch in batches:
            for domain in batch.column("domain").unique().to_pylist():
                if domain not in models_local:
                    continue
                pos, med, mean, scale, forest = models_local[domain]
                rows = batch.filter(pc.equal(batch.column("domain"), domain))
                x = np.array([rows.column(MATRIX_COLUMNS[p]).to_numpy(zero_copy_only=False) for p in pos], dtype=float)
                x = x.reshape(len(pos), rows.num_rows).T
                x = np.where(np.isnan(x), med[None, :], x)
                x = (x - mean[None, :]) / scale[None, :]
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in passthrough), pa.array(forest.raw_scores(x))],
                                                 names=schema.names)

    return matrix.select("domain", *id_cols, *MATRIX_COLUMNS).mapInArrow(score, schema)


def label_scores(raw: DataFrame, models: dict[str, DomainModel]) -> DataFrame:
    """``score = raw_score - offset`` and ``label = -1`` exactly when the score is below 0."""
    offsets = F.create_map(*[x for d, m in models.items() for x in (F.lit(d), F.lit(m.offset))])
    score = F.col("raw_score") - offsets[F.col("domain")]
    return raw.withColumn("score", score).withColumn(
        "label", F.when(F.col("score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int"))


def scoring_matrix(bedside_vitals: DataFrame | None, prescriptions: DataFrame | None,
                   transfers: DataFrame | None, models: dict[str, DomainModel] | None = None) -> DataFrame:
    """The aligned scoring matrix with ``order_time`` (reading time for vitals, else null).

    ``patient_id`` keeps the input's key type; all three inputs must share it. Route changes are counted
    if the ``models`` were fitted on counted ones.
    """
    count_routes = bool(models and "prescriptions" in models and models["prescriptions"].count_route_changes)
    parts = []
    if bedside_vitals is not None:
        parts.append(("vital_signs", vitals.patient_vital_features(bedside_vitals)
                      .withColumn("entity_id", F.col("row_seq")).withColumn("order_time", F.col("charttime"))))
    if prescriptions is not None:
        parts.append(("prescriptions", rx.patient_prescription_features(prescriptions, count_routes)
                      .withColumn("entity_id", F.col("patient_id"))
                      .withColumn("order_time", F.lit(None).cast("timestamp_ntz"))))
    if transfers is not None:
        parts.append(("transfers", tr.patient_transfer_features(transfers)
                      .withColumn("entity_id", F.col("patient_id"))
                      .withColumn("order_time", F.lit(None).cast("timestamp_ntz"))))
    out = None
    for domain, df in parts:
        # Patients keyed by text (such as uploaded workbooks) keep their key in patient_id only.
        numeric_entity = isinstance(df.schema["entity_id"].dataType, T.IntegralType)
        entity = F.col("entity_id") if numeric_entity else F.lit(None)
        part = df.select(F.lit(domain).alias("domain"), "patient_id",
                         entity.cast("long").alias("entity_id"), "order_time", *aligned_features(domain))
        out = part if out is None else out.unionByName(part)
    return out


def anomaly_scores(matrix: DataFrame, models: dict[str, DomainModel]) -> DataFrame:
    raw = score_matrix(matrix, models, id_cols=["patient_id", "entity_id", "order_time"])
    return label_scores(raw, models)


def category_scores(patients: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean score per (patient, domain) for every listed patient; null where a domain has no rows."""
    means = scores.groupBy("patient_id", "domain").agg(F.avg("score").alias("mean_score"),
                                                       F.count(F.lit(1)).alias("scored_rows"))
    grid = patients.select(F.col("subject_id").alias("patient_id"),
                           F.explode(F.array(*[F.lit(d) for d in DOMAINS])).alias("domain"))
    return grid.join(means, ["patient_id", "domain"], "left").select(
        "patient_id", "domain", "mean_score", F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"))


# ---------------------------------------------------------------- persistence

def frame_of(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows held by Spark's driver as a DataFrame, handed over column by column."""
    struct = T.StructType.fromDDL(schema)
    return spark.createDataFrame(pa.table(dict(zip(struct.names, map(pa.array, zip(*rows))))), struct)


def new_fit_folder(folder: str) -> str:
    """Where a new fit is written under a model folder; nothing reads it before it is published."""
    return f"{folder}/fits/{uuid.uuid4().hex[:12]}"


def save_models(spark: SparkSession, models: dict[str, DomainModel], folder: str, fit: str | None = None) -> None:
    """Write all models as three small tables of a fit of its own, then publish it in the manifest.

    A save broken off midway leaves no manifest or the one before, never a mix of two fits.
    """
    fit = fit or new_fit_folder(folder)

    def write(rows: list[tuple], schema: str, path: str) -> None:
        frame_of(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    write([(d, m.version, m.training_rows, m.trees, m.seed, m.sample_size, m.offset, m.count_route_changes)
           for d, m in models.items()],
          "domain string, version string, training_rows long, trees int, seed int, sample_size int, offset double, "
          "count_route_changes boolean", f"{fit}/meta")
    write([(d, i, *values) for d, m in models.items() for i, values in
           enumerate(zip(m.features, m.positions, m.medians, m.means, m.stds, m.scales))],
          "domain string, ordinal int, feature string, position int, median double, mean double, std double, "
          "scale double", f"{fit}/features")
    write([(d, *node) for d, m in models.items() for node in m.nodes],
          "domain string, tree_id int, node_id int, feature int, split double, left int, right int, size long, "
          "value double", f"{fit}/nodes")
    versions = {m.version for m in models.values()}
    write([(fit.rsplit("/", 1)[-1], versions.pop())], "fit string, version string", f"{folder}/manifest")


def published_fit(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Folder and version of the fit that the manifest names."""
    if not path_exists(spark, f"{folder}/manifest/_SUCCESS"):
        return None
    row = spark.read.parquet(f"{folder}/manifest").first()
    return f"{folder}/fits/{row.fit}", row.version


def load_models(spark: SparkSession, folder: str) -> dict[str, DomainModel]:
    """The published models of a folder."""
    fit, _ = published_fit(spark, folder)
    features, nodes = {}, {}
    for r in spark.read.parquet(f"{fit}/features").orderBy("domain", "ordinal").collect():
        features.setdefault(r.domain, []).append(tuple(r)[2:])
    for r in spark.read.parquet(f"{fit}/nodes").orderBy("domain", "tree_id", "node_id").collect():
        nodes.setdefault(r.domain, []).append(tuple(r)[1:])
    meta = {r.domain: r for r in spark.read.parquet(f"{fit}/meta").collect()}
    return {d: DomainModel(d, m.version, m.training_rows, m.trees, m.seed, m.sample_size, m.offset,
                           *map(list, zip(*features[d])), nodes[d], m.count_route_changes)
            for d in DOMAINS if (m := meta.get(d))}


def load_or_fit(spark: SparkSession, folder: str, sets_factory, version: str = MODEL_VERSION,
                **fit_args) -> tuple[dict[str, DomainModel], str]:
    """Reuse the published models when they carry ``version``; otherwise refit all three.

    Returns the models and ``loaded`` or ``trained``. Scoring never triggers a refit. The fit's folder
    keeps the raw scores of its training rows, see :func:`training_scores`.
    """
    published = published_fit(spark, folder)
    if published and published[1] == version:
        return load_models(spark, folder), "loaded"
    fit = new_fit_folder(folder)
    models = fit_models(sets_factory(), version=version, staging=fit, **fit_args)
    save_models(spark, models, folder, fit)
    return models, "trained"


def training_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``domain, entity_key, raw_score`` of every training row, as written when the models were fitted."""
    return spark.read.parquet(f"{published_fit(spark, folder)[0]}/training_scores")
