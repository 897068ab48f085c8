"""Streaming sources for staging and landing data, and backfills that replay staging history through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.model import Feed
from tallystar.operators.parsing import parse_lines, filter_well_formed
from tallystar.session import UNSORTED_WRITES, settings, run_concurrently
from tallystar.sources.frames import union_all
from tallystar.sources.landing import Landing
from tallystar.sources.paths import SharedPath, is_hidden
from tallystar.sources.scratch import new_scratch_path

Streams = Mapping[Feed, DataFrame]


def read_staging_stream(
    spark: SparkSession, source_dir: object, feed: Feed
) -> DataFrame:
    """Stream a feed's staged rows from the Parquet files under ``source_dir``, regardless of file age."""
    reader = spark.readStream.schema(feed.staging_schema).option("maxFileAge", "36500d")
    return reader.parquet(
        SharedPath(spark, source_dir).pattern, recursiveFileLookup=True
    )


def read_landing_stream(spark: SparkSession, landing: object, feed: Feed) -> DataFrame:
    """Stream parsed rows from a feed's landing files, with ``loaded_at`` set to the current UTC time.

    Malformed lines are skipped and left for the load job to handle.
    """
    landing = Landing.at(spark, landing)
    if hidden_files := [
        file.name for file in landing.feed_files(feed) if is_hidden(file.name)
    ]:
        raise ValueError(
            f"a file stream would miss {hidden_files} in {feed.name}; rename them"
        )
    parsed_df = filter_well_formed(
        parse_lines(landing.stream(feed).select("line_text"), feed)
    )
    utc_now_expr = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return parsed_df.selectExpr(*feed.columns, f"{utc_now_expr} AS loaded_at")


def backfill(
    staging: Mapping[Feed, DataFrame],
    start_job: Callable[[Streams], StreamingQuery],
    waves: int = 3,
) -> None:
    """Replay staging tables through a streaming job in ``loaded_at`` order, split into waves.

    Each wave covers about the same number of load runs. ``start_job`` is called once per wave, so the job stops
    and resumes from its checkpoint between waves.
    """
    spark = next(iter(staging.values())).sparkSession
    root = SharedPath(spark, new_scratch_path(spark, "backfill"))
    epoch_seconds = (
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', loaded_at)"
    )
    load_times = union_all(
        df.selectExpr(f"{epoch_seconds} AS time") for df in staging.values()
    ).distinct()
    cutoffs = load_times.approxQuantile(
        "time", [wave / waves for wave in range(1, waves)], 0.01
    )
    wave_expr = " + ".join(
        ["0", *(f"int({epoch_seconds} > {int(cutoff)})" for cutoff in cutoffs)]
    )

    def write_wave_partitions(feed: Feed) -> None:
        df = staging[feed].selectExpr("*", f"{wave_expr} AS wave")
        df.write.partitionBy("wave").parquet(str(root / "held" / feed.name))
        (root / feed.name).make_folder()

    with settings(spark, UNSORTED_WRITES):
        run_concurrently(
            spark, [partial(write_wave_partitions, feed) for feed in staging]
        )
    for wave in range(waves):
        for feed in staging:
            partition_dir = root / "held" / feed.name / f"wave={wave}"
            if partition_dir.exists():
                partition_dir.move_to(root / feed.name / f"wave-{wave}")
        start_job(
            {
                feed: read_staging_stream(spark, root / feed.name, feed)
                for feed in staging
            }
        ).awaitTermination()
