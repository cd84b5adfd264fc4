"""Data profiling for training and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.nested import aggregate_to_rows, map_literal, make_struct
from shelfcast.functions.numeric import is_finite
from shelfcast.functions.statistics import alias_expressions
from shelfcast.operators.moments import compute_moments
from shelfcast.operators.vocabulary import Vocabulary, index_column
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import FeatureSpec

# 2^14 registers give distinct counts with a standard error of 0.8% in 16 KB per column.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and counts of rows, nulls and non-finite values."""
    profiles = [
        make_struct(
            column_name=lit(column),
            position=lit(position),
            data_type=lit(data_type.removesuffix("_ntz")),
            n_rows=count("*"),
            n_null=count_if(isnull(column)),
            n_not_finite=count_if(
                ~is_finite(column) if data_type in ("double", "float") else lit(False)
            ),
        )
        for position, (column, data_type) in enumerate(df.dtypes)
    ]
    return aggregate_to_rows(df, profiles)


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``n_values``) and approximate distinct count (``n_levels``).

    Runs in a single pass that shuffles HyperLogLog sketches instead of values.
    """
    estimates = []
    for column in columns:
        # Hash the values first: the sketch ignores empty strings, which are a valid level here.
        hashed = when(isnotnull(column), xxhash64(column))
        n_levels = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))
        estimates.append(
            make_struct(
                column_name=lit(column), n_values=count(column), n_levels=n_levels
            )
        )
    return aggregate_to_rows(df, estimates)


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the functional dependency between each ordered pair of categorical columns.

    Of the ``n_levels`` in ``from_column``, ``n_determined`` map to a single ``to_column`` value.
    Of the ``n_rows``, ``n_exceptions`` differ from the most frequent value for their level.
    """
    column_pairs = list(permutations(columns, 2))
    counts_df = df.groupBy(*columns).agg(count("*").alias("n"))
    pair_structs = [
        make_struct(
            from_column=lit(from_col),
            to_column=lit(to_col),
            level=col(from_col),
            partner=col(to_col),
        )
        for from_col, to_col in column_pairs
    ]
    level_stats_df = (
        counts_df.select("n", inline(array(*pair_structs)))
        .dropna()
        .groupBy("from_column", "to_column", "level", "partner")
        .agg(F.sum("n").alias("n"))
        .groupBy("from_column", "to_column", "level")
        .agg(*alias_expressions(n="sum(n)", n_usual="max(n)", n_partners="count(*)"))
    )
    all_pairs_df = create_local_dataframe(
        df.sparkSession, column_pairs, "from_column string, to_column string"
    )
    return (
        level_stats_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("from_column", "to_column")
        .agg(
            *alias_expressions(
                n_rows="zeroifnull(sum(n))",
                n_levels="count(level)",
                n_determined="count_if(n_partners = 1)",
                n_exceptions="zeroifnull(sum(n - n_usual))",
            )
        )
    )


def compare_vocabularies(
    train_df: DataFrame, score_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each level's row count, share and index between the training and scoring tables."""
    joined_df = _describe_levels(train_df, columns, "train").join(
        _describe_levels(score_df, columns, "score"), ["column_name", "level"], "full"
    )
    return joined_df.select(
        "column_name",
        "level",
        *(
            zeroifnull(name).alias(name)
            for name in ("train_rows", "score_rows", "train_share", "score_share")
        ),
        "train_index",
        "score_index",
    )


def describe_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each encoded feature's name, non-zero count, mean, standard deviation and label correlation."""
    nonzero_flags = {column: f"nonzero_{i}" for i, column in enumerate(spec.numbers)}
    table = compute_moments(
        df, spec, **{name: col(column) != 0 for column, name in nonzero_flags.items()}
    )
    moments, layout = table.moments(), table.layout
    mean = moments.mean.tolist()
    sd = moments.sd.tolist()
    label_scatter = moments.label_scatter.tolist()
    summary = []
    for position, (name, (column, level)) in enumerate(
        zip(layout.names, layout.features)
    ):
        n_nonzero = (
            table.moments(table[nonzero_flags[column]]).n
            if level is None
            else round(mean[position] * moments.n)
        )
        scale = moments.n * sd[position] * sd[-1]
        correlation = label_scatter[position] / scale if scale else None
        stats = (
            (mean[position], sd[position], correlation)
            if moments.n
            else (None, None, None)
        )
        summary.append((position, name, n_nonzero, *stats))
    schema = "position int, feature string, n_nonzero bigint, mean double, sd double, label_correlation double"
    return create_local_dataframe(df.sparkSession, summary, schema)


def find_scoring_errors(
    df: DataFrame, spec: FeatureSpec, vocabulary: Vocabulary, key_col: str
) -> DataFrame:
    """Report the predictors that prevent rows from being scored, deduplicated per ``key_col`` value.

    ``problem`` is ``missing``, ``not_finite`` or ``unseen``; ``level`` holds the unseen value.
    """
    checks = []
    for column in spec.predictors:
        error_type = when(isnull(column), "missing")
        level = lit(None).cast("string")
        if column in spec.categories:
            error_type = error_type.when(
                col(index_column(column)) == vocabulary.sizes[column], "unseen"
            )
            level = col(column)
        else:
            error_type = error_type.when(~is_finite(column), "not_finite")
        checks.append(
            make_struct(column_name=lit(column), problem=error_type, level=level)
        )
    checked_df = vocabulary.index(df, "keep").select(key_col, inline(array(*checks)))
    return checked_df.where("problem IS NOT NULL").distinct()


def _describe_levels(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    vocabulary = Vocabulary.fit(df, columns)
    total = map_literal(vocabulary.totals, "bigint")[col("column_name")]
    return vocabulary.table.select(
        "column_name",
        "level",
        col("n_rows").alias(f"{prefix}_rows"),
        (col("n_rows") / total).alias(f"{prefix}_share"),
        col("level_index").alias(f"{prefix}_index"),
    )
