"""Column expressions shared by every job.

All helpers return Spark ``Column`` expressions, so they stay inside the JVM and
inside whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

# Placeholder the source systems write instead of a missing day offset.
DAYS_PLACEHOLDER = 365243


def quoted(name: str) -> str:
    """A column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col(quoted(name))


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Every non-string column (the notion of "numeric" the profiles use)."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in skip
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into SQL NULL in every floating column, in one projection."""
    return df.select(
        *[
            F.when(~F.isnan(qcol(f.name)), qcol(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else qcol(f.name)
            for f in df.schema.fields
        ]
    )


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is missing or den is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sentinel_to_null(c: Column, value: float = DAYS_PLACEHOLDER) -> Column:
    """The value, or NULL where it equals the placeholder."""
    return F.when(~c.eqNullSafe(F.lit(value)), c)


def indicator(c: Column, value: str) -> Column:
    """1 where the value equals the text exactly, else 0 (also for NULL)."""
    return c.eqNullSafe(F.lit(value)).cast("int")


def row_sum_skip_nulls(cols: Sequence[Column]) -> Column:
    """Row-wise sum that skips missing values (0 when all are missing)."""
    out = F.lit(0)
    for c in cols:
        out = out + F.coalesce(c, F.lit(0))
    return out


def row_sum_strict(cols: Sequence[Column]) -> Column:
    """Row-wise sum that is NULL as soon as any input is NULL."""
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def row_product(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out * c
    return out


def row_stats(cols: Sequence[Column]) -> dict[str, Column]:
    """Row-wise min, max, mean and population variance over the values present.

    Missing values are skipped; every statistic is NULL when all are missing.
    """
    present = [F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols]
    n = row_sum_strict(present)
    total = row_sum_skip_nulls(cols)
    mean = F.when(n > 0, total / n)
    sq_dev = row_sum_skip_nulls([F.pow(c - mean, 2) for c in cols])
    return {
        "MIN": F.least(*cols),
        "MAX": F.greatest(*cols),
        "MEAN": mean,
        "VAR": F.when(n > 0, sq_dev / n),
    }


def sentinel_flag(c: Column, value: float = DAYS_PLACEHOLDER) -> Column:
    """True where the value equals the placeholder; a missing value gives false."""
    return c.eqNullSafe(F.lit(value))


def threshold_flag(c: Column, above: float = 0) -> Column:
    """1 where the value exceeds ``above``, else 0 (also when missing)."""
    return F.when(c > above, F.lit(1)).otherwise(F.lit(0))


def days_to_years(c: Column, absolute: bool = True) -> Column:
    """A day offset in years: ``|x| / 365``, or ``x / -365`` when not absolute."""
    return (F.abs(c.cast("double")) if absolute else c.cast("double") / -1.0) / 365.0
