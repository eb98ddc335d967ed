"""Schema validation for delivered exports and feeds, run before they are used in a build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.incremental.feeds import PAYMENT_FEED, SUBSCRIPTION_UPDATES, USAGE_FEED
from lapsewise.operators.frames import create_local_df
from lapsewise.plans import staging
from lapsewise.plans.model import view_name
from lapsewise.session import run_concurrently
from lapsewise.sources import schemas
from lapsewise.sources.exports import find_schema_mismatches
from lapsewise.sources.files import Folder

# The staging view that cleans each file in a delivery.
STAGING_VIEW_BY_SOURCE = {
    **{view_name(view.raw): view for view in staging.VIEWS.values()},
    **{
        feed.name: feed.view
        for feed in (SUBSCRIPTION_UPDATES, PAYMENT_FEED, USAGE_FEED)
    },
}
_RESULT_SCHEMA = (
    "table_name string, delivery string, missing_columns string, unexpected_columns string, "
    "accepted boolean, row_count bigint, dated_rows bigint"
)


def validate_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Validate each export and feed in a folder, using the folder name as the delivery name.

    A table is rejected if any of its files is missing a declared column or has a type mismatch,
    which would fail any job that reads it. Extra columns and column order do not matter. For an
    accepted table, ``dated_rows`` counts the rows whose last date column can be parsed.
    """
    folder = Folder(spark, location)

    def validate_source(name: str) -> tuple:
        path = folder.locate(f"{name}.parquet")
        expected_schema = schemas.SOURCE_SCHEMAS[name.removeprefix("raw_")]
        missing = sorted(find_schema_mismatches(spark, [path], expected_schema))
        unexpected = sorted(
            {*spark.read.parquet(path).columns} - {*expected_schema.names}
        )
        counts = None, None
        if not missing:
            *_, date_field = (
                field
                for field in STAGING_VIEW_BY_SOURCE[name].fields
                if field.source.endswith("_date")
            )
            df = spark.read.schema(expected_schema).parquet(path)
            counts = df.agg(F.count("*"), F.count(date_field.value())).first()
        delivery = folder.uri.rpartition("/")[2]
        return (
            name,
            delivery,
            ",".join(missing),
            ",".join(unexpected),
            not missing,
            *counts,
        )

    source_names = [
        name for name in STAGING_VIEW_BY_SOURCE if folder.has(f"{name}.parquet")
    ]
    results = run_concurrently(
        spark, *(partial(validate_source, name) for name in source_names)
    )
    return create_local_df(spark, results, _RESULT_SCHEMA)
