"""Export a fitted model as a standard MLlib pipeline that any Spark job can load and apply to raw rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from shelfcast.functions.statistics import quoted
from shelfcast.operators.binning import bin_column, build_bucketizers
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.training import Model
from shelfcast.operators.vocabulary import index_column
from shelfcast.spec import FEATURES, PREDICTION


def to_pipeline(spark: SparkSession, model: Model) -> PipelineModel:
    """Convert a model's vocabularies, bins and regressor to a ``PipelineModel`` independent of this library.

    The pipeline adds the same ``prediction`` as the model, plus intermediate columns, and drops
    rows that cannot be scored.
    """
    layout = model.layout
    finite_filter = " AND ".join(
        [
            "true",
            *(
                f"abs({quoted(column)}) < double('inf')"
                for column in layout.spec.numbers
            ),
        ]
    )
    indexers = [
        StringIndexerModel.from_labels(
            list(levels), column, index_column(column), "skip"
        )
        for column, levels in layout.levels.items()
    ]
    if isinstance(model, LinearModel) and model.n_train:
        return PipelineModel(
            [
                _build_sql_transformer(where=finite_filter),
                *indexers,
                _build_linear_stage(model),
            ]
        )
    if isinstance(model, MLlibModel) and model.regressor:
        return PipelineModel(
            [
                _build_sql_transformer(where=finite_filter),
                *indexers,
                *_build_mllib_stages(spark, model),
            ]
        )
    return PipelineModel(
        [_build_sql_transformer(f"double(NULL) AS {PREDICTION}", where="false")]
    )


def _build_mllib_stages(spark: SparkSession, model: MLlibModel) -> list[Transformer]:
    layout = model.layout
    stages = build_bucketizers(layout.edges)
    input_cols = []
    for column in layout.spec.predictors:
        if column not in layout.levels:
            input_cols.append(bin_column(column) if column in layout.edges else column)
        elif (n_levels := len(layout.levels[column])) > 1:
            # OneHotEncoder names its outputs after the levels and rejects empty strings, so pass it
            # indices without the level names in their metadata.
            code_col = f"{column}_code"
            one_hot_col = f"{column}_indicators"
            metadata = {"ml_attr": {"type": "nominal", "num_vals": n_levels}}
            metadata_df = spark.range(0).select(
                lit(0.0).alias(code_col, metadata=metadata)
            )
            stages.append(
                _build_sql_transformer(
                    f"{quoted(index_column(column))} + 0 AS {quoted(code_col)}"
                )
            )
            stages.append(
                OneHotEncoder(inputCol=code_col, outputCol=one_hot_col).fit(metadata_df)
            )
            input_cols.append(one_hot_col)
    return [
        *stages,
        VectorAssembler(inputCols=input_cols, outputCol=FEATURES),
        model.regressor,
    ]


def _build_linear_stage(model: LinearModel) -> SQLTransformer:
    terms = [f"{model.intercept!r}D"]
    for column in model.layout.spec.predictors:
        coefficients = [
            f"{model.coefficients[position]!r}D"
            for position in model.layout.positions(column)
        ]
        if column in model.layout.levels:
            terms.append(
                f"array({', '.join([*coefficients, '0D'])})[int({quoted(index_column(column))})]"
            )
        else:
            terms.append(f"{coefficients[0]} * {quoted(column)}")
    return _build_sql_transformer(f"{' + '.join(terms)} AS {PREDICTION}")


def _build_sql_transformer(*select_exprs: str, where: str = "true") -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *select_exprs])} FROM __THIS__ WHERE {where}"
    )
