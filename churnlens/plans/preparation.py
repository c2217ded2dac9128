"""The preparation chain: from the account feature table to model matrices.

Order, as in the analysis: mode filling of the categorical and plan columns,
mean filling of the eleven numeric ones (made DOUBLE), capping at three
population standard deviations, one-hot encoding of city, registration
channel and payment method, min-max or standard scaling, removal of four
collinear columns, significance selection and PCA.  The whole chain is one
``PipelineModel``: fitted once, stored, and applied unchanged to hold-out or
scoring rows.

By default the statistics are fitted on every labelled row, as the original
analysis did; :func:`fit_chain` takes any fitting subset, e.g. training rows
only, to avoid leaking hold-out rows into the preparation.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.pca import PrincipalComponents
from churnlens.operators.preprocess import (DropColumns, MeanImputer, MinMaxScaling,
                                            ModeImputer, OutlierCapper, SelectColumns,
                                            StandardScaling, TextOrderOneHot)
from churnlens.operators.selection import SignificanceSelector
from churnlens.operators.splitting import holdout_flag, stratified_fold
from churnlens.plans import features
from churnlens.session import stored_once
from churnlens.sources.readers import source_path

KEY, LABEL = "msno", "is_churn"

# Filled with the most frequent value.
MODE_COLUMNS = ("city", "registered_via", "payment_method_id", "payment_plan_days",
                "is_auto_renew", "is_cancel")
# Filled with the mean, then capped.
MEAN_COLUMNS = ("plan_list_price", "actual_amount_paid", "num_unq", "total_secs", "percent_25",
                "percent_50", "percent_100", "registration_day", "transaction_day",
                "membership_expire_day", "last_play_day")
# One-hot encoded.
CATEGORY_COLUMNS = ("city", "registered_via", "payment_method_id")
# Columns the analysis drops as collinear after scaling.
PRUNED_COLUMNS = ("membership_expire_day", "percent_100", "registered_via_9",
                  "payment_method_id_38")
# Numeric features tested by ANOVA on the min-max branch (the rest take chi-squared).
MINMAX_ANOVA_COLUMNS = ("payment_plan_days", "plan_list_price", "actual_amount_paid", "num_unq",
                        "total_secs", "percent_25", "percent_50", "registration_day",
                        "transaction_day", "last_play_day")
# Components kept per branch.
BRANCH_COMPONENTS = {"minmax": 25, "standard": 50}

CLEAN_ORDER = (KEY, LABEL) + MODE_COLUMNS + MEAN_COLUMNS


def cleaning_stages(head=(KEY, LABEL)) -> list:
    order = list(head) + list(MODE_COLUMNS) + list(MEAN_COLUMNS)
    return [SelectColumns(cols=order), ModeImputer(cols=list(MODE_COLUMNS)),
            MeanImputer(cols=list(MEAN_COLUMNS)), OutlierCapper(cols=list(MEAN_COLUMNS), k=3.0)]


def encoding_stages() -> list:
    return [TextOrderOneHot(cols=list(CATEGORY_COLUMNS))]


def scaling_stage(branch: str, head=(KEY, LABEL)):
    if branch == "minmax":
        return MinMaxScaling(exclude=list(head))
    if branch == "standard":
        return StandardScaling(exclude=list(head))
    raise ValueError(f"unknown branch {branch!r}")


def selection_stage(branch: str):
    if branch == "minmax":
        return SignificanceSelector(label=LABEL, keep=[KEY, LABEL],
                                    anova_cols=list(MINMAX_ANOVA_COLUMNS), rest="chi2")
    return SignificanceSelector(label=LABEL, keep=[KEY, LABEL], rest="anova")


def chain(branch: str, components: int | None = None, upto: str = "pca") -> Pipeline:
    """The preparation pipeline of one branch, optionally cut after a step."""
    stages = cleaning_stages()
    if upto == "clean":
        return Pipeline(stages=stages)
    stages += encoding_stages()
    if upto == "encode":
        return Pipeline(stages=stages)
    stages.append(scaling_stage(branch))
    if upto == "scale":
        return Pipeline(stages=stages)
    stages.append(DropColumns(cols=list(PRUNED_COLUMNS)))
    if upto == "prune":
        return Pipeline(stages=stages)
    stages.append(selection_stage(branch))
    if upto == "select":
        return Pipeline(stages=stages)
    k = components or BRANCH_COMPONENTS[branch]
    stages.append(PrincipalComponents(k=k, keep=[KEY, LABEL]))
    return Pipeline(stages=stages)


def fit_chain(fit_rows: DataFrame, branch: str, components: int | None = None,
              upto: str = "pca") -> PipelineModel:
    """Fit the chain of ``branch`` on ``fit_rows`` (one or two aggregate jobs per step)."""
    return chain(branch, components, upto).fit(fit_rows)


def stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled feature table, worked out once for given sources."""
    return features.stored_features(spark, base_dir)[0]


def stored_branch(spark: SparkSession, base_dir: str, branch: str) -> str:
    """Folder with the fitted ``chain`` of a branch and its model ``matrix``, fitted once for given sources."""
    def build(path: str) -> None:
        rows = stored_features(spark, base_dir)
        model = fit_chain(rows, branch)
        model.write().save(os.path.join(path, "chain"))
        model.transform(rows).select(KEY, LABEL, "components").write.parquet(os.path.join(path, "matrix"))

    return stored_once(spark, f"prepared-{branch}",
                       [source_path(base_dir, s) for s in features.LABELLED_SOURCES], build)


def stage_of(model: PipelineModel, cls) -> object:
    for stage in model.stages:
        if isinstance(stage, cls):
            return stage
    raise LookupError(cls.__name__)


def indicator_map(df: DataFrame, indicator_cols: list[str], value_type: str) -> DataFrame:
    """Gather indicator columns into one MAP<STRING, value_type> column named ``indicators``."""
    kv = []
    for c in indicator_cols:
        kv += [F.lit(c), F.col(c).cast(value_type)]
    mapped = F.create_map(*kv) if kv else F.create_map().cast(f"map<string,{value_type}>")
    rest = [c for c in df.columns if c not in set(indicator_cols)]
    return df.select(*rest, mapped.alias("indicators"))


def with_split(df: DataFrame) -> DataFrame:
    return holdout_flag(df, KEY)


def training_rows(df: DataFrame) -> DataFrame:
    return with_split(df).where(~F.col("is_test")).drop("is_test")


def folds_of(train: DataFrame, k: int = 10) -> DataFrame:
    return stratified_fold(train, KEY, LABEL, k=k)
