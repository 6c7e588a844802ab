"""How central the members of overlapping groups are: a weighted random walk from group to group.

Two members are linked by every group that holds both.  The walk passes scores through the groups, so the links, of which a
large group has very many, are never listed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.sources.tables import stored_table

STAY = 0.85
#: Largest relative error of a score.
PRECISION = 5e-4
_STEPS = 5


def _step(members: DataFrame, scores: DataFrame, count: int, pace: float) -> DataFrame:
    """One step from ``scores`` (member, weight, groups, previous, score), with the ``residual`` of the scores it started from.

    All joins are shuffled: broadcasts would bring the scores to the driver several times in every step.
    """
    shares = members.join(scores.selectExpr("member", "score / weight as share").hint("merge"), "member")
    totals = shares.groupBy("group").agg(F.sum("share").alias("total"))
    received = members.join(totals.hint("merge"), "group").groupBy("member").agg(F.sum("total").alias("received"))
    # A member receives nothing from itself, though its own share is in the total of each of its groups.
    walked = (1 - STAY) / count + STAY * (F.col("received") - F.col("groups") * F.col("score") / F.col("weight"))
    moved = scores.join(received.hint("merge"), "member").withColumn("walked", walked)
    return moved.select(
        "member",
        "weight",
        "groups",
        F.col("score").alias("previous"),
        (pace * (F.col("walked") - F.col("previous")) + F.col("previous")).alias("score"),
        (F.abs(F.col("walked") - F.col("score")) / F.col("weight")).alias("residual"),
    )


def centrality(members: DataFrame) -> DataFrame:
    """Partners and score of every member that shares a group with another one.

    ``members`` has a row for each group and member; repeated ones count once.  The weight w of a link is the number of groups
    with both members, and W the sum over all links of a member.  The score is the solution of
    score(v) = 0.15 / N + 0.85 * sum(score(u) * w(u, v) / W(u)) over the N members returned; all scores sum to 1.
    Returns member, partners (distinct members linked to it) and score.
    """
    members = members.select("group", "member").dropna().distinct()
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    members = stored_table(members.join(sizes.hint("merge"), "group"), "memberships")
    pairs = members.select("group", "member").join(members.select("group", F.col("member").alias("partner")).hint("merge"), "group")
    partners = pairs.where("member != partner").select("member", "partner").distinct().groupBy("member").agg(F.count("*").alias("partners"))
    scores = members.groupBy("member").agg(F.sum(F.col("size") - 1).alias("weight"), F.count("*").alias("groups"))
    total = members.agg(F.sum(F.col("size") - 1), F.count_distinct("member")).first()
    if not total[0]:
        return partners.withColumn("score", F.lit(0.0))
    members = members.drop("size")
    scores = scores.withColumns({"previous": F.lit(0.0), "score": F.col("weight") / total[0]})

    # Chebyshev's steps for a walk whose changes shrink by STAY at least: about a third as many as plain ones.
    pace, done = 1.0, 0
    while True:
        for _ in range(_STEPS):
            scores = _step(members, scores, total[1], pace)
            done += 1
            pace = 1 / (1 - STAY**2 / (2 if done == 1 else 4 / pace))
        scores = stored_table(scores, "scores")
        # In relation to the members' weights, no error exceeds the largest residual divided by 1 - STAY.
        largest = F.max("residual") / (1 - STAY)
        error = scores.agg((largest * F.max(F.col("weight") / F.abs("previous"))).alias("error")).first()["error"]
        if error <= PRECISION:
            return partners.join(scores.select("member", F.col("previous").alias("score")).hint("merge"), "member")
