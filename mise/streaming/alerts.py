"""Alerts for waiting searches: the first new recipe that has every ingredient asked for.

Search requests and export files are two streams of one query. What a batch
brings is kept per batch, so a search finds recipes that were read before it,
a recipe finds searches that still wait, and a replayed batch replaces its own
output. The result therefore doesn't depend on which stream runs ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise.functions.parsing import split_terms
from mise.schema import INGREDIENT, VIDEO_ID
from mise.sources.stash import stash
from mise.streaming.exports import _start, landed_files, parsed_stream, write_batch

#: Recipes that arrive in the first stretch of time a waiting search looks at, about.
FIRST_STRETCH = 1_000


def exported_recipes(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The recipes of whole files (``file_name``, ``text``): when each arrived and its distinct ingredients."""
    rows = parsed_stream(files).where(F.col(VIDEO_ID).isNotNull() & F.col(INGREDIENT).isNotNull())
    return rows.groupBy("file_name", VIDEO_ID).agg(F.collect_set(INGREDIENT).alias("ingredients")).join(
        deliveries.select("file_name", "arrived_at"), "file_name")


def _signature(words: Column) -> Column:
    """64 bits with one set for each word of an array, by its hash: a set's bits include those of its subsets."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseOR(bit(x)))


def first_answers(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per request its first recipe, by arrival, file and video, that arrived since and has all its terms.

    Each request is compared only with the recipes that have its rarest term
    among ``recipes``, and with none if one of its terms is in no recipe. Most
    are answered soon, so requests look at a short stretch of time first, in
    which about ``FIRST_STRETCH`` recipes arrive; only those still waiting look
    at longer ones.
    """
    at = F.unix_micros("arrived_at")
    begin, end, n = recipes.agg(F.min(at), F.max(at), F.count(F.lit(1))).first()
    by_ingredient = recipes.withColumn("has", _signature(F.col("ingredients"))).withColumn("key", F.explode("ingredients"))
    counts = by_ingredient.groupBy(F.col("key").alias("term")).agg(F.count("*").alias("n"))
    asked = requests.select("request_id", "requested_at", "terms", F.explode("terms").alias("term")).join(counts, "term", "left")
    waiting = stash(asked.groupBy("request_id", "requested_at", "terms").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("rarest")).where("rarest.n > 0").select(
        "request_id", "requested_at", "terms", F.col("rarest.term").alias("key"), _signature(F.col("terms")).alias("needs")), "waiting-searches")
    begin, span = begin or 0, (end or 0) - (begin or 0)
    since = F.greatest(F.unix_micros("requested_at") - begin, F.lit(0))
    stretch = span * FIRST_STRETCH // max(n, 1) + 1
    answers = None
    while True:
        # A stretch and the next one hold all that arrived up to the end of both, so what is found there comes first.
        own = F.floor(since / stretch)
        looking = waiting.withColumn("stretch", F.explode(F.array(own, own + 1)))
        found = looking.join(by_ingredient.withColumn("stretch", F.floor((at - begin) / stretch)), ["key", "stretch"]).where(
            (F.col("arrived_at") >= F.col("requested_at")) & (F.col("has").bitwiseAND(F.col("needs")) == F.col("needs"))
            & (F.size(F.array_except("terms", "ingredients")) == 0)
        ).groupBy("request_id").agg(F.min(F.struct("arrived_at", "file_name", VIDEO_ID)).alias("first")).select("request_id", "first.*")
        if stretch > span:
            return found if answers is None else answers.unionByName(found)
        found = stash(found, "answered-searches")
        answers = found if answers is None else answers.unionByName(found)
        waiting = waiting.join(found, "request_id", "left_anti")
        stretch *= 16


def recipe_alerts(
    spark: SparkSession, landing_dir: str, requests_dir: str, deliveries: DataFrame, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Alerts each search once, as soon as an exported recipe has all its ingredients.

    Export files land in ``landing_dir`` in the order of their arrival, which
    ``deliveries`` tells; files with one arrival time land together. Requests
    land in ``requests_dir`` as Parquet files. Searches wait without time limit;
    those without terms are ignored. :func:`current_alerts` reads the alerts.
    """
    files = landed_files(spark, landing_dir, files_per_batch)
    requests = spark.readStream.schema("request_id BIGINT, requested_at TIMESTAMP, terms_text STRING").option(
        "recursiveFileLookup", "true").parquet(requests_dir)
    both = files.unionByName(requests, allowMissingColumns=True)
    root = out_dir.rstrip("/")

    def alert(batch: DataFrame, batch_id: int) -> None:
        terms = F.array_distinct(split_terms(F.col("terms_text")))
        new = batch.where("request_id IS NOT NULL").select("request_id", "requested_at", terms.alias("terms")).where(F.size("terms") > 0)
        write_batch(new, f"{root}/requests", batch_id)
        write_batch(exported_recipes(batch.where("file_name IS NOT NULL").select("file_name", "text"), deliveries),
                    f"{root}/recipes", batch_id)
        session = batch.sparkSession
        known = session.read.parquet(f"{root}/requests").where(F.col("batch_id") <= batch_id)
        recipes = session.read.parquet(f"{root}/recipes").where(F.col("batch_id") <= batch_id)
        waiting = known.where(F.col("batch_id") < batch_id)
        if batch_id:
            alerted = session.read.parquet(f"{root}/alerts").where(F.col("batch_id") < batch_id)
            waiting = waiting.join(alerted, "request_id", "left_anti")
        new = known.where(F.col("batch_id") == batch_id)
        oldest = new.agg(F.min("requested_at")).first()[0]  # no recipe before it can answer a new search
        answers = first_answers(waiting, recipes.where(F.col("batch_id") == batch_id))
        if oldest is not None:
            answers = answers.unionByName(first_answers(new, recipes.where(F.col("arrived_at") >= F.lit(oldest))))
        write_batch(answers, f"{root}/alerts", batch_id)

    return _start(both.writeStream.foreachBatch(alert), checkpoint, trigger)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far: request_id, arrived_at, file_name and video_id of the first answering recipe."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/alerts").select("request_id", "arrived_at", "file_name", VIDEO_ID)
