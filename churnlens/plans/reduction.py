"""Result tables of the preparation chain: cleaning, encoding, scaling, selection, PCA."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType)

from churnlens.operators.pca import PrincipalComponentsModel
from churnlens.operators.preprocess import TextOrderOneHotModel
from churnlens.operators.profiling import describe
from churnlens.operators.selection import (anova_statistics, chi2_statistics,
                                           correlated_pairs_table, correlation_matrix,
                                           correlation_table, prune_by_threshold, SignificanceSelectorModel)
from churnlens.plans.features import scoring_inputs
from churnlens.plans.preparation import (CLEAN_ORDER, KEY, LABEL, MINMAX_ANOVA_COLUMNS,
                                         chain, cleaning_stages, fit_chain, folds_of,
                                         indicator_map, stage_of, stored_branch, stored_features,
                                         training_rows, with_split)
from churnlens.session import work_dir
from churnlens.sources.readers import read_source
from pyspark.ml import Pipeline


def _partial_clean(spark: SparkSession, base_dir: str, steps: int) -> DataFrame:
    feats = stored_features(spark, base_dir)
    model = Pipeline(stages=cleaning_stages()[:steps]).fit(feats)
    return model.transform(feats).select(*CLEAN_ORDER)


def mode_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table with categorical and plan columns filled by their most frequent value."""
    return _partial_clean(spark, base_dir, 2)


def mean_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mode-filled table with the numeric features made DOUBLE and filled by their mean."""
    return _partial_clean(spark, base_dir, 3)


def outlier_capping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-filled table with numeric features clamped to mean +- 3 population std."""
    return _partial_clean(spark, base_dir, 4)


def clean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned modelling table (filled and capped); its fitted values are stored."""
    feats = stored_features(spark, base_dir)
    model = chain("minmax", upto="clean").fit(feats)
    model.write().overwrite().save(work_dir(spark, "clean_features_chain"))
    return model.transform(feats).select(*CLEAN_ORDER)


def _encoded(spark, base_dir, branch: str, upto: str):
    feats = stored_features(spark, base_dir)
    model = fit_chain(feats, branch, upto=upto)
    names = stage_of(model, TextOrderOneHotModel).indicator_names()
    return model, model.transform(feats), names


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned table with city, channel and payment method as 0/1 indicators (first level dropped)."""
    model, out, names = _encoded(spark, base_dir, "minmax", "encode")
    model.write().overwrite().save(work_dir(spark, "one_hot_chain"))
    return indicator_map(out, names, "int")


def minmax_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every encoded feature rescaled to [0, 1] by its minimum and maximum."""
    _, out, names = _encoded(spark, base_dir, "minmax", "scale")
    return indicator_map(out, names, "double")


def standard_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every encoded feature centred and divided by its population standard deviation."""
    _, out, names = _encoded(spark, base_dir, "standard", "scale")
    return indicator_map(out, names, "double")


def _scaled_features(spark, base_dir):
    _, out, _ = _encoded(spark, base_dir, "minmax", "scale")
    cols = [c for c in out.columns if c not in (KEY, LABEL)]
    return out, cols


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of scaled features (NULL for constant ones)."""
    out, cols = _scaled_features(spark, base_dir)
    return correlation_table(spark, cols, correlation_matrix(out, cols))


def correlated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair of distinct scaled features once, strongest correlation first."""
    out, cols = _scaled_features(spark, base_dir)
    return correlated_pairs_table(spark, cols, correlation_matrix(out, cols))


def _pruned(spark, base_dir, branch):
    feats = stored_features(spark, base_dir)
    model = fit_chain(feats, branch, upto="prune")
    names = stage_of(model, TextOrderOneHotModel).indicator_names()
    return model.transform(feats), names


def prune_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both scaled tables without the four collinear columns, marked by branch."""
    parts = []
    for branch in ("minmax", "standard"):
        out, names = _pruned(spark, base_dir, branch)
        kept = [n for n in names if n in out.columns]
        mapped = indicator_map(out, kept, "double")
        parts.append(mapped.select(F.lit(branch).alias("branch"), *mapped.columns))
    return reduce(DataFrame.unionByName, parts)


def correlation_threshold_pruning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which scaled features go because they are collinear with an earlier one, and both tables without them."""
    out, cols = _scaled_features(spark, base_dir)
    found = prune_by_threshold(cols, correlation_matrix(out, cols))
    dropped = [name for name, kept, *_ in found if not kept]
    path = work_dir(spark, "pruned_by_threshold")
    out.drop(*dropped).write.parquet(os.path.join(path, "minmax"))
    _encoded(spark, base_dir, "standard", "scale")[1].drop(*dropped).write.parquet(os.path.join(path, "standard"))
    return spark.createDataFrame([(name, i + 1, *rest) for i, (name, *rest) in enumerate(found)],
                                 "feature string, position int, is_kept boolean, kept_instead string, corr double")


_SCORE_SCHEMA = StructType([StructField("feature", StringType()),
                            StructField("chi2", DoubleType()),
                            StructField("p_value", DoubleType())])


def _clean_float(x):
    return None if x is None else float(x)


def chi2_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-squared score and p-value of each flag or indicator against churn (min-max branch)."""
    out, _ = _pruned(spark, base_dir, "minmax")
    cols = [c for c in out.columns if c not in (KEY, LABEL) and c not in MINMAX_ANOVA_COLUMNS]
    rows = [(f, _clean_float(s), _clean_float(p)) for f, s, p in chi2_statistics(out, cols, LABEL)]
    return spark.createDataFrame(rows, _SCORE_SCHEMA)


def anova_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA F and p-value of numeric features (min-max) and of all features (standard)."""
    rows = []
    for branch in ("minmax", "standard"):
        out, _ = _pruned(spark, base_dir, branch)
        cols = (list(MINMAX_ANOVA_COLUMNS) if branch == "minmax"
                else [c for c in out.columns if c not in (KEY, LABEL)])
        rows += [(branch, f, _clean_float(s), _clean_float(p))
                 for f, s, p in anova_statistics(out, cols, LABEL)]
    schema = StructType([StructField("branch", StringType()), StructField("feature", StringType()),
                         StructField("f_value", DoubleType()), StructField("p_value", DoubleType())])
    return spark.createDataFrame(rows, schema)


def _full_chain(spark, base_dir, branch):
    feats = stored_features(spark, base_dir)
    return feats, fit_chain(feats, branch)


def significant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features kept per branch (p-value <= 0.05), in the order they are listed."""
    rows = []
    for branch in ("minmax", "standard"):
        feats = stored_features(spark, base_dir)
        model = fit_chain(feats, branch, upto="select")
        selected = stage_of(model, SignificanceSelectorModel).value("selected")
        rows += [(branch, f, i + 1) for i, f in enumerate(selected)]
    schema = StructType([StructField("branch", StringType()), StructField("feature", StringType()),
                         StructField("position", IntegerType())])
    return spark.createDataFrame(rows, schema)


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of variance of each principal component and the running total, per branch."""
    rows = []
    for branch in ("minmax", "standard"):
        _, model = _full_chain(spark, base_dir, branch)
        ratios = stage_of(model, PrincipalComponentsModel).value("ratios")
        total = 0.0
        for k, r in enumerate(ratios):
            total += r
            rows.append((branch, k + 1, float(r), float(min(total, 1.0))))
    schema = StructType([StructField("branch", StringType()),
                         StructField("component", IntegerType()),
                         StructField("ratio", DoubleType()),
                         StructField("cumulative", DoubleType())])
    return spark.createDataFrame(rows, schema)


def save_matrix(model: PipelineModel, matrix: DataFrame, name: str) -> DataFrame:
    """Store the fitted chain and the matrix, and return the matrix read back."""
    spark = matrix.sparkSession
    base = work_dir(spark, name)
    model.write().overwrite().save(os.path.join(base, "chain"))
    matrix.write.mode("overwrite").parquet(os.path.join(base, "matrix"))
    return spark.read.parquet(os.path.join(base, "matrix"))


def model_matrix(spark: SparkSession, base_dir: str, branch: str) -> DataFrame:
    feats, model = _full_chain(spark, base_dir, branch)
    matrix = model.transform(feats).select(KEY, LABEL, "components")
    return save_matrix(model, matrix, f"model_matrix_{branch}")


def model_matrix_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled accounts projected on the leading 25 components of the min-max branch."""
    return model_matrix(spark, base_dir, "minmax")


def model_matrix_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled accounts projected on the leading 50 components of the standard branch."""
    return model_matrix(spark, base_dir, "standard")


def model_matrix_minmax_no_leak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max model matrix with every statistic fitted on training rows only."""
    feats = with_split(stored_features(spark, base_dir))
    model = fit_chain(feats.where(~F.col("is_test")).drop("is_test"), "minmax")
    scored = model.transform(feats.drop("is_test"))
    flags = feats.select(KEY, "is_test").distinct()
    matrix = scored.join(flags, KEY).select(KEY, LABEL, "is_test", "components")
    return save_matrix(model, matrix, "model_matrix_minmax_no_leak")


def scoring_model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts awaiting a score, prepared with the statistics fitted on labelled accounts."""
    model = PipelineModel.load(os.path.join(stored_branch(spark, base_dir, "minmax"), "chain"))
    rows = scoring_inputs(spark, base_dir).withColumn(LABEL, F.lit(None).cast("int"))
    return model.transform(rows).select(KEY, "components")


def labelled_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and label of every row of the feature table, from the labels and the member rows alone."""
    members = read_source(spark, base_dir, "member_profiles").select(KEY)
    return read_source(spark, base_dir, "churn_labels").select(KEY, LABEL).join(members, KEY, "left")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 training and hold-out split of labelled accounts by key hash."""
    return with_split(labelled_keys(spark, base_dir)).select(KEY, LABEL, "is_test")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten folds over the training rows that keep the churn balance."""
    return folds_of(training_rows(labelled_keys(spark, base_dir))).select(KEY, LABEL, "fold")


def _summary(spark, base_dir, exact):
    feats = stored_features(spark, base_dir)
    clean = chain("minmax", upto="clean").fit(feats).transform(feats).select(*CLEAN_ORDER)
    cols = [c for c in clean.columns if c != KEY]
    return describe(clean, cols, exact=exact)


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every cleaned column."""
    return _summary(spark, base_dir, exact=True)


def feature_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same description with approximate quartiles, for very large tables."""
    return _summary(spark, base_dir, exact=False)
