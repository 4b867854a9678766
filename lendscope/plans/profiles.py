"""Profiles of the applications and history tables: missing values, types,
distributions, category counts, default rates, correlations and densities.

Each profile is a function from DataFrame to a small DataFrame; wide tables
are profiled in one scan (one wide aggregate or one unpivot), never one job
per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lendscope.functions.columns import days_to_years, numeric_columns, qcol, quoted, safe_divide, string_columns
from lendscope.operators.encoding import long_values
from lendscope.operators.statistics import (
    correlations_with,
    corrected_moments,
    equal_width_histogram,
    exact_quantiles,
    gaussian_kde,
    gaussian_kde_pairs,
    pearson,
    rank_by,
    roc_auc,
    string_or_number_text,
    summary,
    unpivot,
)
from lendscope.operators.relational import first_rows
from lendscope.plans.features import stored_model_matrix
from lendscope.sources.schemas import TABLE_NAMES
from lendscope.sources.tables import output_path, read_table, read_tables, store_table

EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
MAIN_AMOUNTS = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE")
DAYS_PER_YEAR = 365


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing_total, nan_total, row_count)`` for every column.

    One aggregate counts all columns in one pass and leaves a single row, which is
    then turned into one row per column, also for a table without rows."""

    def counts(field) -> Column:
        name = quoted(field.name)
        nan = f"isnan({name})" if isinstance(field.dataType, (DoubleType, FloatType)) else "false"
        totals = f"count_if({name} is null or {nan}) as missing_total, count_if({nan}) as nan_total, count(1) as row_count"
        return F.expr(f"struct({totals})").alias(field.name)

    counted = df.agg(*[counts(field) for field in df.schema.fields])
    return counted.unpivot([], None, "column_name", "counts").select("column_name", "counts.*")


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, largest first, ties by name."""
    counts = missing_counts(df)
    pct = F.when(F.col("row_count") > 0, 100.0 * F.col("missing_total") / F.col("row_count"))
    return counts.select("column_name", "missing_total", pct.alias("missing_percent")).orderBy(
        F.col("missing_total").desc(), F.col("column_name")
    )


def all_tables_missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing and NaN counts for every column of several tables."""
    parts = []
    for name, df in tables.items():
        c = missing_counts(df)
        pct = F.when(F.col("row_count") > 0, 100.0 * F.col("missing_total") / F.col("row_count"))
        parts.append(c.select(F.lit(name).alias("table_name"), "column_name", "missing_total", "nan_total", pct.alias("missing_percent")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, rows, missing values and distinct values of every column of several tables."""
    listed, counted = [], []
    for name, df in tables.items():
        listed += [(name, f.name, f.dataType.simpleString()) for f in df.schema.fields]
        # Adding zero makes -0.0 and 0.0 one value.
        plain = df.withColumns({c: qcol(c) + 0.0 for c, kind in df.dtypes if kind == "double"})
        values = long_values(plain, df.columns).groupBy("column_name", "value").count()
        counted.append(
            values.groupBy("column_name").agg(
                F.sum("count").alias("row_count"),
                F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("missing_count"),
                F.count("value").alias("distinct_count"),
            ).withColumn("table_name", F.lit(name))
        )
    counts = reduce(DataFrame.unionByName, counted)
    columns = next(iter(tables.values())).sparkSession.createDataFrame(listed, "table_name string, column_name string, data_type string")
    found = columns.join(counts, ["table_name", "column_name"], "left")
    return found.fillna(0).select("table_name", "column_name", "data_type", "row_count", "missing_count", "distinct_count")


def schema_profile(df: DataFrame) -> DataFrame:
    """Type and non-missing count per column, and how many columns share the type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    per_type: dict[str, int] = {}
    for t in types.values():
        per_type[t] = per_type.get(t, 0) + 1
    counts = missing_counts(df)
    type_of = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    count_of = F.create_map(*[x for t, n in per_type.items() for x in (F.lit(t), F.lit(n))])
    return counts.select(
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        (F.col("row_count") - F.col("missing_total")).alias("non_missing"),
        count_of[type_of[F.col("column_name")]].cast("int").alias("type_column_count"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False) -> DataFrame:
    """count, mean, std, min, quartiles, max per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return summary(unpivot(df, cols), ["column_name"], approximate=approximate)


def cohorts(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Every row tagged 'all', and defaulted rows tagged again 'defaulted'."""
    tags = F.when(F.col(label) == 1, F.array(F.lit("all"), F.lit("defaulted"))).otherwise(F.array(F.lit("all")))
    return df.withColumn("cohort", F.explode(tags))


def cohort_describe(df: DataFrame, columns: Sequence[str] = MAIN_AMOUNTS) -> DataFrame:
    """Summary statistics of the given columns for all rows and for defaulters."""
    long = unpivot(cohorts(df), columns, keep=["cohort"])
    return summary(long, ["cohort", "column_name"])


def shape_moments(df: DataFrame) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of every numeric column."""
    return corrected_moments(unpivot(df, numeric_columns(df)), ["column_name"])


def string_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-missing values per string column."""
    long = unpivot(df, string_columns(df), value_type="string")
    return long.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and percentage of each non-NULL value per column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), string_or_number_text(df, c).alias("value")) for c in columns])).alias("p")
    ).select("p.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.withColumn("percent", 100.0 * F.col("count") / total)


def cohort_value_counts(df: DataFrame, columns: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Per (column, value): counts and shares among all rows and among defaulters."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), string_or_number_text(df, c).alias("value")) for c in columns])
    long = df.select(F.explode(pairs).alias("p"), qcol(label).alias("_y")).select("p.*", "_y").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("all_count"), F.count_if(F.col("_y") == 1).alias("defaulted_count")
    )
    per_col = Window.partitionBy("column_name")
    all_total = F.sum("all_count").over(per_col)
    def_total = F.sum("defaulted_count").over(per_col)
    return counts.select(
        "column_name",
        "value",
        "all_count",
        "defaulted_count",
        (100.0 * F.col("all_count") / all_total).alias("all_percent"),
        F.when(def_total > 0, 100.0 * F.col("defaulted_count") / def_total).alias("defaulted_percent"),
    )


def class_balance(df: DataFrame, segments: Mapping[str, object], label: str = "TARGET") -> DataFrame:
    """Label counts and shares within each named segment (a boolean Column)."""
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in segments.items()])
    tagged = df.select(F.explode(tags).alias("segment"), qcol(label).alias(label)).where(F.col("segment").isNotNull())
    counts = tagged.groupBy("segment", label).agg(F.count(F.lit(1)).alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("segment"))
    return counts.withColumn("share", share.cast("double"))


def target_rate_by_category(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Applicants, defaulters and default rate per value of every string column."""
    cols = string_columns(df)
    long = unpivot(df, cols, keep=[label], value_type="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(label) == 1).alias("defaulters")
    )
    return counts.withColumn("default_rate", F.col("defaulters") / F.col("applicants"))


def sentinel_impact(df: DataFrame, column: str = "DAYS_EMPLOYED", value: int = 365243, label: str = "TARGET") -> DataFrame:
    """Row count and default percentage with and without a placeholder value."""
    flag = qcol(column).eqNullSafe(F.lit(value)).alias("is_placeholder")
    counts = df.groupBy(flag).agg(F.count(F.lit(1)).alias("applicants"), F.count_if(qcol(label) == 1).alias("_d"))
    both = df.sparkSession.createDataFrame([(True,), (False,)], "is_placeholder boolean")
    out = both.join(counts, "is_placeholder", "left")
    return out.select(
        "is_placeholder",
        F.coalesce("applicants", F.lit(0)).alias("applicants"),
        F.when(F.col("applicants") > 0, 100.0 * F.col("_d") / F.col("applicants")).alias("default_percent"),
    )


def outlier_counts(df: DataFrame, column: str = "AMT_INCOME_TOTAL", above: float = 10_000_000, label: str = "TARGET") -> DataFrame:
    """Rows above a threshold and the largest value, for all rows and for defaulters."""
    tagged = cohorts(df, label)
    counts = tagged.groupBy("cohort").agg(
        F.count_if(qcol(column) > above).alias("outliers"), F.max(qcol(column)).cast("double").alias("max_income")
    )
    names = df.sparkSession.createDataFrame([("all",), ("defaulted",)], "cohort string")
    return names.join(counts, "cohort", "left").select(
        "cohort", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"), "max_income"
    )


def years_from_days(c) -> object:
    """Absolute day offset in years."""
    return days_to_years(c, absolute=True)


def age_bin_default_rate(df: DataFrame, edges: Sequence[float] = tuple(range(20, 75, 5)), label: str = "TARGET") -> DataFrame:
    """Right-closed age brackets (lo, hi]; ages outside every bracket are left out."""
    years = years_from_days(F.col("DAYS_BIRTH"))
    bin_expr = None
    for i in range(len(edges) - 1):
        cond = (years > edges[i]) & (years <= edges[i + 1])
        bin_expr = F.when(cond, F.lit(i + 1)) if bin_expr is None else bin_expr.when(cond, F.lit(i + 1))
    binned = df.select(bin_expr.alias("bin"), years.alias("years"), qcol(label).alias("_y")).where(F.col("bin").isNotNull())
    stats = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("applicants"), F.avg("_y").alias("default_rate"), F.avg("years").alias("mean_years")
    )
    bins = df.sparkSession.createDataFrame(
        [(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)], "bin int, lo double, hi double"
    )
    return bins.join(stats, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"), "default_rate", "mean_years"
    )


def goods_to_credit_ratio(df: DataFrame) -> DataFrame:
    """Goods price over credit after filling gaps (0 and 1), per row."""
    return df.withColumn(
        "ratio", safe_divide(F.coalesce(F.col("AMT_GOODS_PRICE"), F.lit(0.0)), F.coalesce(F.col("AMT_CREDIT"), F.lit(1.0)))
    )


def goods_to_credit_ratio_profile(df: DataFrame) -> DataFrame:
    """Summary statistics of the filled goods-to-credit ratio for all rows and for defaulters."""
    long = cohorts(goods_to_credit_ratio(df)).select("cohort", F.col("ratio").alias("value"))
    return summary(long, ["cohort"])


def complete_case_pair_sample(df: DataFrame, upto: int = 100000) -> DataFrame:
    """Complete rows among the applications numbered 0..``upto`` by ascending id.

    The cut is made by position before incomplete rows are dropped, without a
    global sort in one task."""
    first = first_rows(df.where(F.col("SK_ID_CURR").isNotNull()), "SK_ID_CURR", upto + 1)
    kept = first.dropna(subset=["TARGET", *EXT_SOURCES, "DAYS_BIRTH"])
    return kept.select("SK_ID_CURR", "TARGET", *EXT_SOURCES, years_from_days(F.col("DAYS_BIRTH")).alias("YEARS_BIRTH"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Pearson r for every ordered pair, over pairwise-complete rows; with
    ``strict`` any missing value in a column blanks its correlations."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(qcol(c)).alias(f"c_{i}") for i, c in enumerate(columns)]
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            p = pearson(qcol(a).cast("double"), qcol(b).cast("double"))
            aggs += [p["n"].alias(f"n_{i}_{j}"), p["r"].alias(f"r_{i}_{j}")]
            cells.append((i, j, a, b))
    wide = df.agg(*aggs)
    structs = []
    for i, j, a, b in cells:
        r = F.col(f"r_{i}_{j}")
        if strict:
            complete = (F.col(f"c_{i}") == F.col("_rows")) & (F.col(f"c_{j}") == F.col("_rows"))
            r = F.when(complete, r)
        structs.append(
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n_{i}_{j}").cast("bigint").alias("n"), r.alias("r"))
        )
    out = wide.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    return out.drop("n") if strict else out


def target_correlations(df: DataFrame, label: str = "TARGET", exclude: Sequence[str] = ()) -> DataFrame:
    """Correlation of every numeric column with the label, ranked; undefined ones unranked."""
    cols = [c for c in numeric_columns(df, exclude=[label, *exclude])]
    return rank_by(correlations_with(df, cols, label), "r", "column_name")


def score_auc(df: DataFrame, columns: Sequence[str] = EXT_SOURCES, label: str = "TARGET", approximate_bins: int | None = None) -> DataFrame:
    """AUC of each column as a predictor where a lower value means higher risk."""
    long = unpivot(df, columns, keep=[label]).select("column_name", (-F.col("value")).alias("score"), F.col(label).alias("label"))
    return roc_auc(long, ["column_name"], approximate_bins=approximate_bins)


def histogram_by_label(df: DataFrame, bins: int = 20, label: str = "TARGET", labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Histograms of three affordability ratios on edges shared by both labels,
    with the counts split by label."""
    ratios = df.select(
        qcol(label).alias("TARGET"),
        safe_divide(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")).alias("LOAN_INCOME_RATIO"),
        safe_divide(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")).alias("ANNUITY_INCOME_RATIO"),
        safe_divide(F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")).alias("ANNUITY LENGTH"),
    )
    long = unpivot(ratios, ["LOAN_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "ANNUITY LENGTH"], keep=["TARGET"])
    hist = equal_width_histogram(long, ["column_name"], bins, split=("TARGET", labels))
    return hist.select("column_name", "bin", F.col("TARGET").cast("int").alias("TARGET"), "lo", "hi", "count")


DENSITY_COLUMNS = (
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "REGION_POPULATION_RELATIVE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
)


def density_histogram(df: DataFrame, columns: Sequence[str] = DENSITY_COLUMNS, max_bins: int = 50) -> DataFrame:
    """Unit-area histograms with Freedman-Diaconis bin width per cohort and column."""
    long = unpivot(cohorts(df), columns, keep=["cohort"]).where(F.col("value").isNotNull())
    groups = ["cohort", "column_name"]
    stats = long.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    quart = exact_quantiles(long, groups, {"_q1": 0.25, "_q3": 0.75})
    stats = stats.join(quart, groups, "inner")
    n = F.col("_n").cast("double")
    rng = F.col("_mx") - F.col("_mn")
    iqr = F.col("_q3") - F.col("_q1")
    width = 2 * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    fd = F.least(F.lit(max_bins), F.ceil(rng / width))
    fallback = F.least(F.lit(max_bins), F.ceil(F.sqrt(n)))
    k = F.greatest(F.lit(1), F.when((iqr > 0) & (rng > 0), fd).otherwise(fallback)).cast("int")
    same = rng == 0
    stats = stats.select(
        *groups,
        "_n",
        k.alias("_k"),
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    w = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    binned = long.join(F.broadcast(stats), groups, "inner").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("_lo")) / w) + 1, F.col("_k")).cast("int")
    )
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_k")))).select(
        *groups,
        "bin",
        "_n",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == F.col("_k"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
    )
    out = grid.join(counts, [*groups, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    density = F.col("count") / (F.col("_n") * (F.col("hi") - F.col("lo")))
    return out.select(*groups, "bin", "lo", "hi", "count", density.alias("density"))


def with_years(df: DataFrame) -> DataFrame:
    """Rows with age in years added."""
    return df.withColumn("YEARS_BIRTH", years_from_days(F.col("DAYS_BIRTH")))


def kde_by_label(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Gaussian density curves per label of the external scores and age."""
    cols = [*EXT_SOURCES, "YEARS_BIRTH"]
    long = unpivot(with_years(df), cols, keep=[label]).where(F.col(label).isNotNull())
    return gaussian_kde(long, ["column_name", label]).select("column_name", F.col(label).cast("int").alias("TARGET"), "point", "x", "density")


def kde_pairs(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Two-dimensional Gaussian densities per label for every pair of the external scores and age."""
    return gaussian_kde_pairs(with_years(df), [*EXT_SOURCES, "YEARS_BIRTH"], label)


# Jobs on the training applications.


def _train(spark, source_dir: str) -> DataFrame:
    """The training applications."""
    return read_table(spark, source_dir, "application_train")


def run_missing_value_report(spark, source_dir: str) -> DataFrame:
    """Missing-value report of the training applications, also written as a
    CSV file with a header (column name first)."""
    report = missing_report(_train(spark, source_dir))
    path = output_path(spark, "missing_value_report")
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    stored = spark.read.schema("column_name string, missing_total bigint, missing_percent double").option("header", True).csv(path)
    return stored.orderBy(F.col("missing_total").desc(), F.col("column_name"))


def run_all_tables_missing_report(spark, source_dir: str) -> DataFrame:
    """Missing and NaN counts of every column of the eight raw tables."""
    raw = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in TABLE_NAMES}
    return all_tables_missing_report(raw)


def run_schema_profile(spark, source_dir: str) -> DataFrame:
    """Type and non-missing count of every training column."""
    return schema_profile(_train(spark, source_dir))


def run_describe_columns(spark, source_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of every numeric training column."""
    return describe_columns(_train(spark, source_dir))


def run_approximate_quartiles(spark, source_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles, for inputs too large to sort."""
    return describe_columns(_train(spark, source_dir), approximate=True)


def run_cohort_describe(spark, source_dir: str) -> DataFrame:
    """Summary statistics of the four main amounts for all applicants and for defaulters."""
    return cohort_describe(_train(spark, source_dir))


def run_shape_moments(spark, source_dir: str) -> DataFrame:
    """Skewness and kurtosis of every numeric training column."""
    return shape_moments(_train(spark, source_dir))


def run_string_cardinality(spark, source_dir: str) -> DataFrame:
    """Distinct values per string training column."""
    return string_cardinality(_train(spark, source_dir))


def run_suite_value_counts(spark, source_dir: str) -> DataFrame:
    """Count and share of each accompanying-person value."""
    return value_counts(_train(spark, source_dir), ["NAME_TYPE_SUITE"]).drop("column_name")


def run_all_value_counts(spark, source_dir: str) -> DataFrame:
    """Value counts of every string column of earlier applications."""
    prev = read_table(spark, source_dir, "previous_application")
    return value_counts(prev, string_columns(prev))


# Contact and family columns profiled alongside the string columns.
CONTACT_COLUMNS = ("CNT_CHILDREN", "FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL")


def run_cohort_value_counts(spark, source_dir: str) -> DataFrame:
    """Category counts and shares among all applicants and among defaulters."""
    train = _train(spark, source_dir)
    return cohort_value_counts(train, string_columns(train) + list(CONTACT_COLUMNS))


def run_class_balance(spark, source_dir: str) -> DataFrame:
    """Label counts and shares overall and in two contact segments."""
    segments = {"all": F.lit(True), "FLAG_PHONE=1": F.col("FLAG_PHONE") == 1, "FLAG_EMAIL=0": F.col("FLAG_EMAIL") == 0}
    return class_balance(_train(spark, source_dir), segments)


def run_target_rate_by_category(spark, source_dir: str) -> DataFrame:
    """Default rate per category of every string training column."""
    return target_rate_by_category(_train(spark, source_dir))


def run_employment_sentinel_impact(spark, source_dir: str) -> DataFrame:
    """Default rates with and without the employment placeholder."""
    return sentinel_impact(_train(spark, source_dir))


def run_income_outlier_counts(spark, source_dir: str) -> DataFrame:
    """Incomes above ten million among all applicants and among defaulters."""
    return outlier_counts(_train(spark, source_dir))


def run_age_histogram(spark, source_dir: str) -> DataFrame:
    """Histogram of age in years with 25 equal-width bins."""
    train = _train(spark, source_dir)
    long = train.select(F.lit("YEARS_BIRTH").alias("column_name"), (F.col("DAYS_BIRTH") / -DAYS_PER_YEAR).alias("value"))
    return equal_width_histogram(long, ["column_name"], 25).select("bin", "lo", "hi", "count")


def run_histogram_by_label(spark, source_dir: str) -> DataFrame:
    """Label-split histograms of three affordability ratios."""
    return histogram_by_label(_train(spark, source_dir))


def run_density_histogram(spark, source_dir: str) -> DataFrame:
    """Freedman-Diaconis density histograms of seven columns per cohort."""
    return density_histogram(_train(spark, source_dir))


def run_kde_by_label(spark, source_dir: str) -> DataFrame:
    """Gaussian density curves per label."""
    return kde_by_label(_train(spark, source_dir))


def run_kde_pairs(spark, source_dir: str) -> DataFrame:
    """Two-dimensional Gaussian densities per label."""
    return kde_pairs(_train(spark, source_dir))


CORRELATION_COLUMNS = ("TARGET", *EXT_SOURCES, "DAYS_BIRTH")


def run_correlation_matrix(spark, source_dir: str) -> DataFrame:
    """Pairwise-complete correlation matrix of the label, external scores and age."""
    return correlation_matrix(_train(spark, source_dir), CORRELATION_COLUMNS)


def run_correlation_matrix_strict(spark, source_dir: str) -> DataFrame:
    """Correlation matrix blanked for columns with any missing value."""
    return correlation_matrix(_train(spark, source_dir), CORRELATION_COLUMNS, strict=True)


def run_target_correlations(spark, source_dir: str) -> DataFrame:
    """Every numeric training column ranked by correlation with default."""
    return target_correlations(_train(spark, source_dir))


def run_external_score_auc(spark, source_dir: str) -> DataFrame:
    """Exact AUC of each external score as a predictor of default."""
    return score_auc(_train(spark, source_dir))


def run_approximate_auc(spark, source_dir: str) -> DataFrame:
    """AUC of each external score from 400 ranges of scores."""
    return score_auc(_train(spark, source_dir), approximate_bins=400)


def run_age_bin_default_rate(spark, source_dir: str) -> DataFrame:
    """Default rate and mean age per five-year bracket."""
    return age_bin_default_rate(_train(spark, source_dir))


def run_goods_to_credit_ratio_profile(spark, source_dir: str) -> DataFrame:
    """Summary of the filled goods-to-credit ratio per cohort."""
    return goods_to_credit_ratio_profile(_train(spark, source_dir))


def run_complete_case_pair_sample(spark, source_dir: str) -> DataFrame:
    """Complete rows among the first 100,001 applications by id."""
    return complete_case_pair_sample(_train(spark, source_dir))


def run_approximate_distinct_loans(spark, source_dir: str) -> DataFrame:
    """Distinct earlier loans per applicant from mergeable HyperLogLog sketches
    (about 2% relative standard error).  A sketch grows with what it has seen up to 2 KB,
    so most applicants cost a few bytes and a huge one no more than that."""
    payments = read_table(spark, source_dir, "installments_payments")
    return payments.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("SK_ID_PREV", 12)).alias("distinct_loans")
    )


def run_load_source_tables(spark, source_dir: str) -> DataFrame:
    """Read the eight tables with declared schemas (NaN to NULL), store each
    under the shared folder, and report row and column counts."""
    base = output_path(spark, "source_tables")
    rows = []
    for name, df in read_tables(spark, source_dir).items():
        stored = store_table(spark, df, "source_tables", f"{base}/{name}")
        counted = stored.agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", F.col("row_count").cast("bigint"), F.col("column_count").cast("int"))


# Child tables, their key column and the parent table and key it refers to.
KEY_CHECKS = (
    ("bureau", "SK_ID_CURR", "application_train+application_test", "SK_ID_CURR"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR", "application_train+application_test", "SK_ID_CURR"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
)


# The most hashes, of 8 bytes each, that are sent to every task.
SHARED_HASHES = 500_000


def repeated_rows(df: DataFrame) -> DataFrame:
    """How many rows equal an earlier one (NULLs equal, NaN equal to NaN), as a table of one row.

    Equal rows have equal hashes, so only rows that share their hash have to be compared whole.
    The shared hashes are stored and counted first.  A few are sent to every task to pick these
    rows; if there are many, as in a table loaded twice, all rows are compared."""
    columns = [qcol(c) for c in df.columns]
    row_hash = F.xxhash64(*columns)
    shared = df.groupBy(row_hash.alias("_hash")).count().where("count > 1").select("_hash")
    shared = store_table(df.sparkSession, shared, "shared_row_hashes")
    if shared.count() <= SHARED_HASHES:
        df = df.join(F.broadcast(shared), row_hash == F.col("_hash"), "left_semi")
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"))


def key_validation(child: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Row, repeated-row, orphan-row and NULL-key counts of a child table.

    Rows are counted per key before the join to the parent's distinct keys,
    so a key holding a third of the table moves as one row.  Repeated rows
    compare whole rows (NULLs equal, NaN equal to NaN)."""
    per_key = child.groupBy(qcol(key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing, orphan = F.col("_k").isNull(), F.col("_k").isNotNull() & F.col("_found").isNull()
    totals = per_key.join(parents.withColumn("_found", F.lit(True)), "_k", "left").agg(
        F.sum("_c").alias("row_count"),
        F.sum(F.when(orphan, F.col("_c"))).alias("orphan_rows"),
        F.sum(F.when(missing, F.col("_c"))).alias("null_keys"),
    )
    one = F.lit(1).alias("_one")
    joined = totals.select("*", one).join(repeated_rows(child).select("*", one), "_one")
    return joined.select(
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
    )


def run_history_key_validation(spark, source_dir: str) -> DataFrame:
    """Key checks of the six history tables against their parents, stored as a table."""
    raw = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in TABLE_NAMES}
    parts = []
    for child, key, parent, parent_key in KEY_CHECKS:
        if "+" in parent:
            names = parent.split("+")
            keys = raw[names[0]].select(parent_key).unionByName(raw[names[1]].select(parent_key))
            parent_name = "applications"
        else:
            keys = raw[parent].select(parent_key)
            parent_name = parent
        checked = key_validation(raw[child], key, keys)
        parts.append(
            checked.select(
                F.lit(child).alias("child_table"), F.lit(parent_name).alias("parent_table"), F.lit(key).alias("key_column"), "*"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store_table(spark, out, "history_key_validation")


def run_model_matrix_target_correlations(spark, source_dir: str) -> DataFrame:
    """Every modelling-table feature ranked by correlation with default."""
    matrix = stored_model_matrix(spark, source_dir).where(F.col("TARGET").isNotNull())
    return target_correlations(matrix, "TARGET", exclude=["SK_ID_CURR"])


def run_model_matrix_missing_report(spark, source_dir: str) -> DataFrame:
    """Missing values of every modelling-table column."""
    counts = missing_counts(stored_model_matrix(spark, source_dir))
    pct = F.when(F.col("row_count") > 0, 100.0 * F.col("missing_total") / F.col("row_count"))
    return counts.select("column_name", "missing_total", pct.alias("missing_percent"))
