"""The review feature job: fit once, apply unchanged.

``derive`` turns reviews and authors into the pre-feature table (join, author
age, text sizes, tokens, label, integer stars). ``fit_transforms`` fits the
only learned state, hashed IDF weights and imputation means, as one MLlib
``PipelineModel``; ``apply_transforms`` applies it to any rows. The training
job fits on the train split and stores the model under a version tag; test
and inference rows reuse it, so their features never depend on each other.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions.text import tokens
from revsight.operators.impute import imputer
from revsight.operators.language import filter_language
from revsight.operators.prepare import (FEATURE_COLUMNS, IMPUTED_COLUMNS, cast_stars,
                                        enrich_reviews, with_review_measures,
                                        with_user_age)
from revsight.operators.sampling import SEED, sample_fraction, split_column
from revsight.operators.text import DEFAULT_MIN_DF, hashing_tf
from revsight.sources import feature_store
from revsight.session import HadoopFS, staged
from revsight.sources.transform_store import TransformStore


def derive(reviews: DataFrame, users: DataFrame, labelled: bool | None = None,
           keep: tuple[str, ...] = (), **join_opts) -> DataFrame:
    """Reviews joined to authors with every derived, not yet fitted, column.

    ``labelled=False`` (the default for inputs without a ``useful`` column)
    leaves ``usefulness`` NULL instead of labelling missing votes."""
    if labelled is None:
        labelled = "useful" in reviews.columns or "useful_votes" in reviews.columns
    extra = tuple(c for c in keep if c in reviews.columns)
    j = enrich_reviews(reviews, users, keep=extra, **join_opts)
    j = cast_stars(with_user_age(j))
    j = with_review_measures(j)
    if not labelled:
        j = j.withColumn("usefulness", F.lit(None).cast("string"))
    return j.withColumn("tokens", tokens("text"))


def feature_pipeline(min_df: int = DEFAULT_MIN_DF) -> Pipeline:
    """Hashed term counts -> IDF -> mean imputer."""
    return Pipeline(stages=[
        hashing_tf("tokens", "tf"),
        IDF(inputCol="tf", outputCol="text_tfidf", minDocFreq=min_df),
        imputer(IMPUTED_COLUMNS),
    ])


def fit_transforms(derived: DataFrame, min_df: int = DEFAULT_MIN_DF) -> PipelineModel:
    """Fit IDF and imputer on ``derived``. Both fits read the same rows, so a
    narrow projection (tokens and the ten imputed columns) is persisted for
    the two passes and released afterwards."""
    narrow = derived.select("tokens", *IMPUTED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return feature_pipeline(min_df).fit(narrow)
    finally:
        narrow.unpersist()


def apply_transforms(model: PipelineModel, derived: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16 feature columns (plus ``keep``) of already derived rows."""
    return model.transform(derived).select(*FEATURE_COLUMNS, *keep)


def review_features(reviews: DataFrame, users: DataFrame, min_df: int = DEFAULT_MIN_DF,
                    **join_opts) -> DataFrame:
    """The 16-column feature table with transforms fitted on all joined rows."""
    derived = derive(reviews, users, **join_opts)
    model = fit_transforms(derived, min_df)
    return apply_transforms(model, derived)


# --- versioned jobs ------------------------------------------------------

@dataclass(frozen=True)
class FeatureJobConfig:
    """Parameters of the feature-store jobs. Unknown or mistyped keys are
    rejected by :meth:`from_dict`."""

    output_path: str
    tag: str
    transform_path: str
    transform_tag: str = "v1"
    splits: dict | None = field(default_factory=lambda: {"train": 0.95, "test": 0.05})
    sample_rate: float = 1.0
    language: str | None = "en"
    min_df: int = DEFAULT_MIN_DF
    seed: int = SEED

    @classmethod
    def from_dict(cls, raw: dict) -> "FeatureJobConfig":
        known = {f.name: f for f in fields(cls)}
        unknown = sorted(set(raw) - set(known))
        if unknown:
            raise ValueError(f"unknown parameters: {unknown}")
        checks = {"output_path": str, "tag": str, "transform_path": str, "transform_tag": str,
                  "sample_rate": (int, float), "language": (str, type(None)), "min_df": int,
                  "seed": int, "splits": (dict, type(None))}
        for k, v in raw.items():
            if not isinstance(v, checks[k]) or (isinstance(v, bool) and checks[k] in (int, (int, float))):
                raise TypeError(f"parameter {k!r} has the wrong type: {v!r}")
        cfg = cls(**raw)
        if not 0.0 <= float(cfg.sample_rate) <= 1.0:
            raise ValueError(f"sample_rate must lie in [0, 1]: {cfg.sample_rate}")
        if cfg.min_df < 0:
            raise ValueError(f"min_df must be >= 0: {cfg.min_df}")
        if cfg.splits is not None:
            for k, v in cfg.splits.items():
                if not isinstance(k, str) or not isinstance(v, (int, float)) or isinstance(v, bool) or v < 0:
                    raise TypeError(f"split weights must map names to non-negative numbers: {cfg.splits}")
        return cfg


def _select_rows(reviews: DataFrame, cfg: FeatureJobConfig) -> DataFrame:
    """Split, then sample, then keep one language (cheapest filter first)."""
    r = reviews.withColumn("split", split_column(cfg.splits, "review_id", cfg.seed))
    if cfg.sample_rate < 1.0:
        r = sample_fraction(r, float(cfg.sample_rate), "review_id", cfg.seed)
    if cfg.language:
        r = filter_language(r, cfg.language)
    return r


def train_feature_store(spark: SparkSession, reviews: DataFrame, users: DataFrame,
                        config: dict | FeatureJobConfig) -> DataFrame:
    """Split, sample and language-filter reviews, fit transforms on the train
    split (or reuse a saved transform tag), write every split under the
    output tag and return the stored table (16 columns plus ``split``)."""
    cfg = config if isinstance(config, FeatureJobConfig) else FeatureJobConfig.from_dict(config)
    feature_store.refuse_existing_tag(spark, cfg.output_path, cfg.tag)
    store = TransformStore(spark, cfg.transform_path)
    params = {"min_df": cfg.min_df}

    # Selected and joined once; fitting and writing both read the result.
    derived = staged(derive(_select_rows(reviews, cfg), users, keep=("split",)), "selected-reviews")
    if store.exists(cfg.transform_tag):
        model = store.load(cfg.transform_tag, params)
    else:
        fit_on = "train" if cfg.splits and "train" in cfg.splits else None
        fit_rows = derived.where(F.col("split") == fit_on) if fit_on else derived
        model = fit_transforms(fit_rows, cfg.min_df)
        store.save(cfg.transform_tag, model, params)
        model = store.load(cfg.transform_tag)
    out = apply_transforms(model, derived, keep=("split",))
    feature_store.write_features(out, cfg.output_path, cfg.tag)
    return feature_store.read_all(spark, cfg.output_path, cfg.tag).select(*FEATURE_COLUMNS, "split")


def inference_feature_store(spark: SparkSession, reviews: DataFrame, users: DataFrame,
                            output_path: str, tag: str, transform_path: str,
                            transform_tag: str = "v1") -> DataFrame:
    """Apply saved transforms to new reviews (no split, sample or filter) and
    write them as the 'general' split. Fails on an unknown transform tag and
    on an existing output tag, before any work."""
    feature_store.refuse_existing_tag(spark, output_path, tag)
    model = TransformStore(spark, transform_path).load(transform_tag)
    out = features_with_model(model, reviews, users).withColumn("split", F.lit("general"))
    feature_store.write_features(out, output_path, tag)
    return feature_store.read_all(spark, output_path, tag).select(*FEATURE_COLUMNS, "split")


def features_with_model(model: PipelineModel, reviews: DataFrame, users: DataFrame,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of ``reviews`` computed with a fitted model, never refitting."""
    return apply_transforms(model, derive(reviews, users, keep=keep), keep=keep)


def describe_transforms(spark: SparkSession, transform_path: str, tag: str,
                        integral: tuple[str, ...] | None = None) -> DataFrame:
    """The stored state of a transform tag as rows (kind, name, value):
    'idf' rows per bucket holding a token (bucket, weight) and 'mean' rows per
    imputed column (column, fill). Read from the saved model files."""
    model = TransformStore(spark, transform_path).load(tag)
    imp_model = model.stages[2]
    idf_data = spark.read.parquet(f"{_stage_path(spark, transform_path, tag, 1)}/data")
    idf_rows = (idf_data.select(F.posexplode(F.arrays_zip(F.col("docFreq").alias("d"),
                                                          vector_to_array("idf").alias("w")))
                                .alias("bucket", "e"))
                .where(F.col("e.d") > 0)
                .select(F.lit("idf").alias("kind"), F.col("bucket").cast("string").alias("name"),
                        F.col("e.w").alias("value")))
    integral = IMPUTED_COLUMNS[:6] + IMPUTED_COLUMNS[7:] if integral is None else integral
    surrogate = imp_model.surrogateDF
    def fill(c: str):
        # Integer columns are filled with the mean truncated toward zero.
        if c not in integral:
            return F.col(c)
        return F.when(F.col(c) >= 0, F.floor(F.col(c))).otherwise(F.ceil(F.col(c))).cast("double")

    means = surrogate.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), fill(c).alias("value"))
        for c in imp_model.getInputCols()])).alias("m"))
    mean_rows = means.select(F.lit("mean").alias("kind"), "m.name", "m.value")
    return idf_rows.unionByName(mean_rows)


def _stage_path(spark: SparkSession, transform_path: str, tag: str, index: int) -> str:
    base = TransformStore(spark, transform_path).model_path(tag) + "/stages"
    names = HadoopFS(spark, base).list_names(base)
    match = [n for n in names if n.startswith(f"{index}_")]
    if not match:
        raise FileNotFoundError(f"stage {index} missing under {base}")
    return f"{base}/{match[0]}"


# --- dataset-level jobs ----------------------------------------------------

def _tables(spark: SparkSession, root: str):
    from revsight.sources import ReviewTables
    return ReviewTables(spark, root)


def dataset_review_features(spark: SparkSession, root: str, min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    t = _tables(spark, root)
    return review_features(t.reviews(), t.users(), min_df)


def store_config(spark: SparkSession, **overrides) -> FeatureJobConfig:
    """A training-store configuration in fresh folders under the session's
    checkpoint folder (for runs that have no store of their own)."""
    from revsight.session import scratch_path
    base = scratch_path(spark, "feature-store")
    raw = {"output_path": f"{base}/features", "tag": "reviews", "transform_path": f"{base}/transforms"}
    raw.update(overrides)
    return FeatureJobConfig.from_dict(raw)


def dataset_train_store(spark: SparkSession, root: str, cfg: FeatureJobConfig | None = None) -> DataFrame:
    t = _tables(spark, root)
    return train_feature_store(spark, t.reviews(), t.users(), cfg or store_config(spark))


def fit_transforms_only(spark: SparkSession, reviews: DataFrame, users: DataFrame,
                        cfg: FeatureJobConfig) -> PipelineModel:
    """Fit (or reuse) the transform tag of a training configuration without
    writing features."""
    store = TransformStore(spark, cfg.transform_path)
    params = {"min_df": cfg.min_df}
    if store.exists(cfg.transform_tag):
        return store.load(cfg.transform_tag, params)
    derived = derive(_select_rows(reviews, cfg), users, keep=("split",))
    model = fit_transforms(derived.where(F.col("split") == "train"), cfg.min_df)
    store.save(cfg.transform_tag, model, params)
    return store.load(cfg.transform_tag)


def dataset_fit_and_save(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    cfg = store_config(spark)
    fit_transforms_only(spark, t.reviews(), t.users(), cfg)
    return describe_transforms(spark, cfg.transform_path, cfg.transform_tag)


def dataset_inference_store(spark: SparkSession, root: str) -> DataFrame:
    """Train the store (fitting transforms on its train split), then apply
    the saved transforms to the review feed as the 'general' split."""
    t = _tables(spark, root)
    cfg = store_config(spark)
    fit_transforms_only(spark, t.reviews(), t.users(), cfg)
    return inference_feature_store(spark, t.review_feed(), t.users(), cfg.output_path, "feed",
                                   cfg.transform_path, cfg.transform_tag)


def dataset_read_split(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    cfg = store_config(spark)
    dataset_train_store(spark, root, cfg)
    return feature_store.read_split(spark, cfg.output_path, cfg.tag, split)


def impute_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing values of feed reviews with means fitted on the dump."""
    t = _tables(spark, root)
    fitted = imputer(IMPUTED_COLUMNS).fit(derive(t.reviews(), t.users()).select(*IMPUTED_COLUMNS))
    feed = derive(t.review_feed(), t.users(), labelled=False)
    return fitted.transform(feed).select("review_id", *IMPUTED_COLUMNS)
