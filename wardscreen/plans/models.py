"""Model jobs: training statistics, forest fitting and reuse, and scoring of patients and cohort."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscreen.operators import alerts, models as m, prescriptions as rx
from wardscreen.session import run_folder, shared_root
from wardscreen.sources.tables import read_table

_CACHE: dict[tuple, dict] = {}

#: Version of the prescription model that counts real route changes.
ROUTE_MODEL_VERSION = f"{m.MODEL_VERSION}-routes"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def cohort_training_sets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return m.training_sets(_t(spark, tables_dir, "chartevents"), _t(spark, tables_dir, "prescriptions"),
                           _t(spark, tables_dir, "transfers"))


def model_folder(spark: SparkSession, tables_dir: str, version: str = m.MODEL_VERSION) -> str:
    """Where the models fitted on one cohort are kept, under the shared root."""
    has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", tables_dir)
    tables = tables_dir.rstrip("/") if has_scheme else os.path.abspath(tables_dir)
    digest = hashlib.sha1(tables.encode()).hexdigest()[:16]
    return os.path.join(shared_root(spark), "models", f"{digest}-{version}")


def fitted_models(spark: SparkSession, tables_dir: str, version: str = m.MODEL_VERSION, sets_factory=None, **fit_args):
    """Load the cohort's saved models or fit and save them; cached for the session.

    Models fitted on other training sets or with other arguments need a ``version`` of their own.
    """
    folder = model_folder(spark, tables_dir, version)
    key = (id(spark), folder)
    if key not in _CACHE:
        sets_factory = sets_factory or (lambda: cohort_training_sets(spark, tables_dir))
        models, _ = m.load_or_fit(spark, folder, sets_factory, version, **fit_args)
        _CACHE[key] = models
    return _CACHE[key]


# ---------------------------------------------------------------- training statistics

def median_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = m.written_sets(cohort_training_sets(spark, tables_dir), run_folder(spark, "median_imputation"))
    return m.training_medians(sets).drop("ordinal")


def approx_training_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.training_medians(cohort_training_sets(spark, tables_dir), approximate=True).drop("ordinal")


def standard_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each imputed feature; a zero deviation scales by 1.

    The training sets are written once: the medians and then the statistics each read them.
    """
    sets = m.written_sets(cohort_training_sets(spark, tables_dir), run_folder(spark, "standard_scaling"))
    medians = m.training_medians(sets).collect()
    out = None
    for domain, df in sets.items():
        used = [(r.ordinal, r.feature, r.median) for r in medians if r.domain == domain and r.median is not None]
        imputed = [F.coalesce(F.col(f).cast("double"), F.lit(med)) for _, f, med in used]
        stats = df.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(imputed)],
                       *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate(imputed)])
        rows = stats.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.lit(o).alias("ordinal"), F.col(f"m{i}").alias("mean"),
                     F.col(f"s{i}").alias("std")) for i, (o, f, _) in enumerate(used)])).alias("s")).select("s.*")
        part = rows.select(F.lit(domain).alias("domain"), "feature", "mean", "std",
                           F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- fitting

def _summary(spark: SparkSession, models: dict[str, m.DomainModel]) -> DataFrame:
    rows = [(d, x.training_rows, x.trees, x.sample_size, x.features, x.version) for d, x in models.items()]
    return spark.createDataFrame(rows, "domain string, training_rows long, trees int, sample_size int, "
                                       "features array<string>, version string")


def domain_model_training(spark: SparkSession, tables_dir: str, version: str = m.MODEL_VERSION) -> DataFrame:
    """Fit the three models afresh and save them under a new run folder."""
    folder = run_folder(spark, "models")
    fit = m.new_fit_folder(folder)
    models = m.fit_models(cohort_training_sets(spark, tables_dir), version=version, staging=fit)
    m.save_models(spark, models, folder, fit)
    return _summary(spark, models)


def model_reuse(spark: SparkSession, tables_dir: str, folder: str | None = None,
                version: str = m.MODEL_VERSION) -> DataFrame:
    """Load the models in ``folder`` when all three carry ``version``, otherwise refit all three."""
    folder = folder or model_folder(spark, tables_dir, version)
    models, status = m.load_or_fit(spark, folder, lambda: cohort_training_sets(spark, tables_dir), version)
    return spark.createDataFrame([(d, status, x.version) for d, x in models.items()],
                                 "domain string, status string, version string")


def isolation_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forests as a node table, split features by name."""
    models = fitted_models(spark, tables_dir)
    rows = []
    for d, x in models.items():
        for t, i, f, s, lft, rgt, size, v in x.nodes:
            leaf = f < 0
            rows.append((d, t, i, None if leaf else x.features[f], None if leaf else s,
                         None if leaf else lft, None if leaf else rgt, size, v if leaf else None))
    return m.frame_of(spark, rows, "domain string, tree_id int, node_id int, feature string, split double, "
                                   "left_child int, right_child int, n_rows long, path_length double")


def _training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = fitted_models(spark, tables_dir)
    return m.label_scores(m.training_scores(spark, model_folder(spark, tables_dir)), models)


def training_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _training_scores(spark, tables_dir).select("domain", "entity_key", "score", "label")


def contamination_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = fitted_models(spark, tables_dir)
    offsets = spark.createDataFrame([(d, x.offset) for d, x in models.items()], "domain string, offset double")
    agg = _training_scores(spark, tables_dir).groupBy("domain").agg(
        F.count(F.lit(1)).alias("training_rows"), F.avg((F.col("score") < 0).cast("double")).alias("flagged_fraction"))
    return agg.join(F.broadcast(offsets), "domain").select("domain", "training_rows", "offset", "flagged_fraction")


# ---------------------------------------------------------------- scoring patients

def feature_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matrix(spark, tables_dir).drop("order_time")


def _matrix(spark: SparkSession, tables_dir: str, models: dict[str, m.DomainModel] | None = None) -> DataFrame:
    return m.scoring_matrix(*(_t(spark, tables_dir, t) for t in ["bedside_vitals", "prescriptions", "transfers"]),
                            models)


def scored_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = fitted_models(spark, tables_dir)
    return m.anomaly_scores(_matrix(spark, tables_dir, models), models)


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_patients(spark, tables_dir).select("domain", "patient_id", "entity_id", "score", "label")


def category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.category_scores(_t(spark, tables_dir, "patients"), scored_patients(spark, tables_dir))


def model_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.model_alerts(scored_patients(spark, tables_dir)).drop("order_time")


def prescription_route_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients' prescriptions scored by a model that learns from and scores real route changes."""
    orders = _t(spark, tables_dir, "prescriptions")
    models = fitted_models(spark, tables_dir, ROUTE_MODEL_VERSION,
                           lambda: {"prescriptions": rx.daily_prescription_features(orders, count_route_changes=True)},
                           count_route_changes=True)
    feature = m.MATRIX_COLUMNS[rx.PRESCRIPTION_FEATURES.index("route_change_count")]
    matrix = m.scoring_matrix(None, orders, None, models).withColumn("route_change_count", F.col(feature).cast("long"))
    raw = m.score_matrix(matrix, models, id_cols=["patient_id", "route_change_count"])
    return m.label_scores(raw, models).select("patient_id", "route_change_count", "score", "label")
