"""Service names that look like another spelling of a busier service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import half_away
from spendscope.operators.staging import stage_logs


def misspelled_services(logs: DataFrame) -> DataFrame:
    """One row per service name that a busier service's name may have been meant by.

    A name's skeleton is its letters and digits in lower case.  ``intended_name`` is the busiest
    service with the same skeleton or, if there is none, the busiest whose skeleton differs by one
    letter inserted, deleted or replaced; digits must agree.  Of equally busy services the first by
    name counts as busier.

    Skeletons one letter apart meet through a deletion index: each sends itself and all its
    one-letter deletions to the keys that these spell, and keeps the busiest name found there.
    Names are never compared in pairs, and few skeletons can share a key.
    """
    services = stage_logs(logs).where(F.col("service_name").isNotNull()).groupBy("service_name").agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("estimated_cost_usd").alias("cost")
    )
    letters_and_digits = F.lower(F.regexp_replace("service_name", r"[^\p{L}\p{Nd}]", ""))
    # The smallest of these is the busiest service.
    standing = F.struct((-F.col("request_count")).alias("fewer"), F.col("service_name").alias("name"))
    named = services.select("*", letters_and_digits.alias("skeleton"), standing.alias("standing")).where("skeleton <> ''")
    skeletons = named.groupBy("skeleton").agg(F.min("standing").alias("best"))

    places = F.sequence(F.lit(1), F.char_length("skeleton"))
    letters = F.filter(places, lambda at: F.substring("skeleton", at, F.lit(1)).rlike(r"\p{L}"))
    shorter = F.transform(
        letters, lambda at: F.struct(F.concat(F.substring("skeleton", F.lit(1), at - 1), F.expr("skeleton").substr(at + 1, F.char_length("skeleton"))).alias("key"), at.alias("at"))
    )
    whole = F.array(F.struct(F.col("skeleton").alias("key"), F.lit(0).alias("at")))
    entries = skeletons.select("skeleton", "best", F.inline(F.concat(whole, shorter)))
    same_key, same_place = Window.partitionBy("key"), Window.partitionBy("key", "at")
    is_whole = F.col("at") == 0
    met = entries.select(
        "skeleton",
        "best",
        F.when(is_whole, F.min(F.when(~is_whole, F.col("best"))).over(same_key))  # a letter inserted
        .otherwise(F.least(F.min(F.when(is_whole, F.col("best"))).over(same_key), F.min("best").over(same_place)))  # deleted, replaced
        .alias("near"),
    )
    near = met.where("near < best").groupBy("skeleton").agg(F.min("near").alias("near"))
    judged = named.join(skeletons, "skeleton").join(near, "skeleton", "left")
    intended = F.when(F.col("best") < F.col("standing"), F.col("best")).otherwise(F.col("near"))
    return judged.where(intended.isNotNull()).select(
        "service_name", intended["name"].alias("intended_name"), "request_count", half_away("cost", 6).alias("total_cost_usd")
    )
