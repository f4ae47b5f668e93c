"""Monthly figures of contact-centre agents, gathered from all exports that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.tables import Tables

SCORED_EXPORTS = ("call", "activity", "evaluation", "chat", "survey")


def scorecard(records: DataFrame) -> DataFrame:
    """One row per agent and month: calls, time online, evaluations, chat rating and net promoter score.

    An agent is the name in lower case without surrounding blanks; rows without a name or time are left out and
    repeated rows count once.  Counts of nothing are 0, scores of nothing are NULL.
    """
    name = F.lower(F.trim("agent"))
    rows = records.where(F.col("export").isin(*SCORED_EXPORTS) & (name != "") & F.col("recorded_at").isNotNull()).distinct()
    of = lambda export, value: F.when(F.col("export") == export, value)
    count = lambda export, condition: F.count_if((F.col("export") == export) & condition)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    share = lambda part, whole: F.when(whole != 0, part / whole)
    answered = F.col("evaluation.score").isNotNull() & F.col("evaluation.max_score").isNotNull()
    points = lambda c: total(of("evaluation", F.when(answered, F.col(f"evaluation.{c}"))))
    taken = (F.col("export") == "call") & (F.col("call.abandoned") == 0)
    online = F.coalesce(F.col("activity.activity") != "Offline", F.lit(True))
    recommends = F.col("survey.recommend_score")
    promoters = count("survey", recommends >= 9) - count("survey", recommends <= 6)
    return rows.groupBy(name.alias("agent"), F.trunc("recorded_at", "month").cast("date").alias("month")).agg(
        F.count_if(taken).alias("calls"), total(F.when(taken, F.col("call.talk_seconds"))).alias("talk_seconds"),
        total(of("activity", F.when(online, F.col("activity.seconds")))).alias("online_seconds"),
        F.count_distinct(of("evaluation", F.struct("recorded_at", "evaluation.evaluator"))).alias("evaluations"),
        share(points("score"), points("max_score")).alias("evaluation_score"),
        F.avg(of("chat", F.col("chat.score"))).alias("chat_score"),
        share(100 * promoters, count("survey", recommends.isNotNull())).alias("promoter_score"))


def agent_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """How each agent did in each month."""
    return scorecard(Tables(spark, base).contact_records)
