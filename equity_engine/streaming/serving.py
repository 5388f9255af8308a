"""Serve forecasts for a stream of requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from equity_engine.model.forecasts import answer_requests, response_documents
from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import load_served_model
from equity_engine.plans.preparation import latest_fundamentals
from equity_engine.sources.requests import decode_requests
from equity_engine.sources.tables import Table, read_table
from equity_engine.streaming.replay import replay
from equity_engine.streaming.sinks import foreach_batch_idempotent, is_replayed_batch
from equity_engine.workspace import run_concurrently, materialize, new_scratch_path


def serve_requests(
    requests: DataFrame, fundamentals: DataFrame, model: PriceModel, folder: str
) -> DataStreamWriter:
    """Log each request id once in ``requests``, and append its prices or its rejection to ``responses``."""
    requests_table, responses_table = (
        Table(requests.sparkSession, folder, name) for name in ("requests", "responses")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if not is_replayed_batch(
            requests_table, batch_df, tag
        ) or not responses_table.has(tag):
            responses_table.append(
                response_documents(
                    answer_requests(
                        requests_table.append(batch_df, tag), fundamentals, model
                    )
                ),
                tag,
            )

    return foreach_batch_idempotent(
        decode_requests(requests.dropDuplicates(["request_id"])), write_batch
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored forecast requests and return a summary of each response."""
    folder = new_scratch_path(spark, "serving")
    fundamentals, model = run_concurrently(
        spark,
        lambda: materialize(latest_fundamentals(spark, data_dir), "fundamentals"),
        partial(load_served_model, spark, data_dir),
    )
    job = partial(serve_requests, fundamentals=fundamentals, model=model, folder=folder)
    replay(read_table(spark, data_dir, "forecast_requests"), job)

    responses_df = Table(spark, folder, "responses").read()
    prices = F.map_values("prices")
    price_sum = F.aggregate(prices, F.lit(0.0), lambda acc, price: acc + price)
    return responses_df.select(
        "request_id",
        "status",
        "n_days",
        F.get(prices, 0).alias("first_price"),
        F.get(prices, F.col("n_days") - 1).alias("last_price"),
        F.try_divide(price_sum, "n_days").alias("mean_price"),
    )
