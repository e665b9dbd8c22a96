"""How often every article will sell in each of the next four weeks.

A forecast weighs three averages of an article's weekly lines: over the whole
time, the last quarter and the last four weeks. The weights are learned from
how well these averages foretold earlier weeks, for each week ahead on its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

AHEAD, QUARTER = 4, 13
#: Weights are learned from so many earlier points in time, four weeks apart.
LEARNED_FROM = 12
#: The less there is to learn from, the nearer the weights stay to the plain average of the whole time.
CAUTION = 10.0
AVERAGES = ("whole", "quarter", "month")


def weekly_averages(fact: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per article and point in time, average lines per week before it and the lines of the four weeks after it.

    The points are 0, 4, 8 and more ``weeks_back`` from the end of day ``end``;
    ``start`` is the fact's first day.
    """
    weekly = fact.groupBy("article_id", F.floor(F.date_diff(end, "transaction_date") / 7).alias("week")).agg(F.count("*").alias("lines"))
    # An article's weeks lie in one row, so that looking at them from several points shuffles and groups nothing more.
    articles = weekly.groupBy("article_id").agg(F.collect_list(F.struct("week", "lines")).alias("sold"))
    points = F.array(*(F.lit(AHEAD * i) for i in range(LEARNED_FROM + 2)))
    seen = articles.select("*", F.explode(points).alias("weeks_back"))
    age = lambda week: week["week"] - F.col("weeks_back")
    seen = seen.withColumn("near", F.filter("sold", lambda week: age(week).between(-AHEAD, QUARTER - 1)))
    lines = lambda condition, weeks="near": F.aggregate(
        weeks, F.lit(0).cast("long"), lambda total, week: total + F.when(condition(age(week)), week["lines"]).otherwise(0)
    )
    sums = seen.select(
        "article_id",
        "weeks_back",
        lines(lambda age: age >= 0, "sold").alias("before"),
        (lines(lambda age: age.between(0, QUARTER - 1)) / QUARTER).alias("quarter"),
        (lines(lambda age: age.between(0, AHEAD - 1)) / AHEAD).alias("month"),
        *(lines(lambda age, i=i: age == -i).alias(f"week_{i}") for i in range(1, AHEAD + 1)),
    )
    weeks = F.greatest((F.date_diff(end, start) + 1) / 7 - F.col("weeks_back"), F.lit(1 / 7))
    return sums.withColumn("whole", F.col("before") / weeks)


def learned_weights(averages: DataFrame) -> dict[int, np.ndarray]:
    """Weights of the averages for each week ahead, at the points 0 and 4 weeks back.

    Least squares over all articles and all points whose four weeks lie
    before the forecast. Only sums of products leave Spark, a row per point.
    """
    products = [F.sum(F.col(a) * F.col(b)) for a in AVERAGES for b in (*AVERAGES, *(f"week_{i}" for i in range(1, AHEAD + 1)))]
    rows = averages.filter("weeks_back > 0").groupBy("weeks_back").agg(F.array(*products).alias("sums")).collect()
    found = {}
    for point in (0, AHEAD):
        earlier = [np.reshape(r["sums"], (len(AVERAGES), -1)) for r in rows if r["weeks_back"] > point]
        sums = np.sum(earlier, axis=0) if earlier else np.zeros((len(AVERAGES), len(AVERAGES) + AHEAD))
        both, ahead = sums[:, : len(AVERAGES)] + CAUTION * np.eye(len(AVERAGES)), sums[:, len(AVERAGES) :]
        ahead[0] += CAUTION
        found[point] = np.linalg.solve(both, ahead).T
    return found


def forecast_demand(fact: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per article and ``week_no`` 1 to 4, the lines expected in that week after day ``end``.

    ``tested_count`` is what the same method, knowing only earlier lines,
    expects of the last four weeks up to ``end``, and ``transaction_count``
    what was sold in them. ``average_count`` is the plain weekly average
    before those weeks, to compare with. An article not sold before is expected 0 times.
    """
    averages = stored(weekly_averages(fact, start, end), "weekly-averages")
    weights = learned_weights(averages)
    expected = lambda point, i: F.greatest(sum(F.lit(float(w)) * F.col(a) for a, w in zip(AVERAGES, weights[point][i - 1])), F.lit(0.0))
    weeks = lambda *columns: F.inline(F.array(*(F.struct(F.lit(i).alias("week_no"), *(c(i) for c in columns)) for i in range(1, AHEAD + 1))))
    coming = averages.filter("weeks_back = 0").select("article_id", weeks(lambda i: expected(0, i).alias("forecast_count")))
    tested = averages.filter(f"weeks_back = {AHEAD}").select(
        "article_id",
        weeks(
            lambda i: expected(AHEAD, i).alias("tested_count"),
            lambda i: F.col(f"week_{i}").alias("transaction_count"),
            lambda i: F.col("whole").alias("average_count"),
        ),
    )
    return coming.join(tested, ["article_id", "week_no"])


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: mean squared error of the tested weeks, and that of the plain average."""
    error = lambda guess: F.avg((F.col(guess) - F.col("transaction_count")) ** 2)
    return forecast.agg(error("tested_count").alias("forecast_error"), error("average_count").alias("average_error"))
