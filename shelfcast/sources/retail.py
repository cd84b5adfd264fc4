"""Table names, CSV layouts and feature specs for the retail chain's data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.projection import usable_rows
from shelfcast.sources.csv_input import CsvLayout
from shelfcast.sources.tables import read_table
from shelfcast.spec import FeatureSpec

HISTORY = "sales_history"
REQUESTS = "score_requests"
REPORTS = "reported_sales"
TRAINING_LINES = "train_csv_lines"
SCORING_LINES = "score_csv_lines"
CATALOG = "item_catalog"
OUTLETS = "outlets"

# The sales target and its six predictors, in feature order.
SALES = FeatureSpec(
    target="item_outlet_sales",
    predictors=(
        "item_visibility",
        "item_type",
        "item_mrp",
        "outlet_identifier",
        "outlet_location_type",
        "outlet_type",
    ),
    categories=(
        "item_type",
        "outlet_identifier",
        "outlet_location_type",
        "outlet_type",
    ),
    key="row_id",
)
CSV_SALES = replace(SALES, key="record_key")

# The header of a labeled export and the types of its numeric fields.
TYPED_TRAINING_CSV = CsvLayout(
    header=(
        "Record_Key",
        "Item_Id",
        "Shelf_Facings",
        "Shelf_Note",
        "Item_Visibility",
        "Item_Type",
        "Item_MRP",
        "Outlet_Identifier",
        "Outlet_Location_Type",
        "Outlet_Type",
        "Item_Outlet_Sales",
    ),
    types={
        "record_key": "bigint",
        "item_id": "bigint",
        "shelf_facings": "int",
        "item_visibility": "double",
        "item_mrp": "double",
        "item_outlet_sales": "double",
    },
)
# Training and scoring keep the record key as a raw string, since it is hashed and returned in the output.
TRAINING_CSV = TYPED_TRAINING_CSV.with_types(record_key="string")
SCORING_CSV = TRAINING_CSV.without(SALES.target)


def read_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history rows that are valid for training, with sales as ``label``."""
    return usable_rows(read_table(spark, data_dir, HISTORY), SALES)


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read request IDs and predictors, dropping the exact duplicates that the queue may deliver."""
    return (
        read_table(spark, data_dir, REQUESTS)
        .select("request_id", *SALES.predictors)
        .distinct()
    )
