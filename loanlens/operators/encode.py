"""Categorical encodings: fitted vocabularies, one-hot indicators, token count columns.

Vocabularies are fitted with one grouped count over an unpivoted frame, so
any number of columns costs one shuffle of (column, value) partial counts.
Only the vocabulary itself reaches the driver: one name per output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_counts(df: DataFrame, cols: list[str], weight: Column | None = None) -> DataFrame:
    """(column_name, value, n): rows holding each non-NULL value of each column, optionally weighted."""
    w = weight if weight is not None else F.lit(1)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(w.cast("long").alias("_w"), F.inline(pairs))
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("_w").alias("n"))


def fit_vocabulary(counts: DataFrame) -> DataFrame:
    """Order levels most frequent first, ties by value; name each indicator.

    Fails at execution when two values of a column differ only by case, since
    their indicator names would collide.
    """
    by_col = Window.partitionBy("column_name")
    order = by_col.orderBy(F.col("n").desc(), F.col("value").asc())
    same_name = Window.partitionBy("column_name", F.lower("value"))
    clash = F.count(F.lit(1)).over(same_name) > 1
    indicator = F.concat(F.col("column_name"), F.lit("_"), F.lower("value"))
    checked = F.when(
        clash,
        F.raise_error(F.concat(F.lit("values differ only by case in column "), F.col("column_name"))),
    ).otherwise(indicator)
    return counts.select(
        "column_name",
        "value",
        F.col("n").cast("long").alias("n"),
        F.row_number().over(order).cast("int").alias("position"),
        checked.cast("string").alias("indicator_name"),
    )


def collect_vocabulary(vocab: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Bring a fitted vocabulary to the driver as {column: [(value, indicator_name), ...]} in position order."""
    out: dict[str, list[tuple[str, str]]] = {}
    for r in vocab.orderBy("column_name", "position").collect():
        out.setdefault(r["column_name"], []).append((r["value"], r["indicator_name"]))
    return out


def one_hot(df: DataFrame, vocabulary: dict[str, list[tuple[str, str]]], drop_source: bool = True) -> DataFrame:
    """Replace each categorical column with 0/1 indicator columns; NULL gives all zeros."""
    keep = [F.col(c) for c in df.columns if not (drop_source and c in vocabulary)]
    indicators = []
    for c, levels in vocabulary.items():
        for value, name in levels:
            indicators.append(F.coalesce((F.col(c) == F.lit(value)).cast("int"), F.lit(0)).alias(name))
    return df.select(*keep, *indicators)


def sorted_tokens(tokens: DataFrame, col: str = "loan_type") -> list[str]:
    """Distinct tokens of a token column (or of an array column) in code-point order."""
    field = tokens.schema[col].dataType
    values = tokens.select(F.explode(col).alias(col)) if field.typeName() == "array" else tokens.select(col)
    return sorted(r[0] for r in values.distinct().collect())
