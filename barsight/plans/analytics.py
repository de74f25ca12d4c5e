"""Cross-sectional analytics over the most traded tickers, clustering and bar anomaly scores.

Pairwise statistics are computed as matrix products rather than as a join of
every ticker pair on every date.  For a universe of U tickers, the returns of
one calendar year form a (days x U) matrix with a presence mask; one
``applyInPandas`` task per year multiplies it out into U x U partial sums (pair
counts, sums, sums of squares and cross products over the dates both tickers
have), and Spark adds the partial sums of all years.  Each task holds at most
366 x U values, whatever the size of the history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.functions.columns import value_present
from barsight.operators.joins import join_small
from barsight.operators.moments import step_count, step_mean, step_stddev
from barsight.operators.relational import ranked_top_k
from barsight.operators.series import COPIES, WEIGHT, collapse_copies, expand_steps, log_return_steps, simple_return_steps
from barsight.sources.catalog import checkpoint_root, stage_table
from barsight.sources.tables import read_price_bars

UNIVERSE_SIZE = 200
MIN_COMMON_DATES = 60
LINK_CORRELATION = 0.6

PAIR_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sx", T.DoubleType()),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.DoubleType()),
        T.StructField("syy", T.DoubleType()),
        T.StructField("sxy", T.DoubleType()),
    ]
)


def most_traded(bars: DataFrame, k: int = UNIVERSE_SIZE) -> DataFrame:
    """The k tickers with the largest total close * volume: idx (0-based rank), ticker.

    Rows count only when close and volume are both present.  Ties go to the
    smaller ticker (binary order).
    """
    tv = F.col("close").cast("double") * F.col("volume").cast("double")
    usable = bars.where(value_present(F.col("close")) & F.col("volume").isNotNull())
    totals = usable.groupBy("ticker").agg(F.sum(tv).alias("_tv"))
    top = ranked_top_k(totals, [F.col("_tv").desc(), F.col("ticker").asc()], k, rank="_rank")
    # Written down once: sums of near-equal tickers could rank differently if taken again.
    return stage_table(top.select((F.col("_rank") - 1).cast("int").alias("idx"), "ticker"), "most-traded")


def daily_ticker_returns(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """r(t, d): each universe ticker's mean simple return per date: idx, Date, r."""
    steps = simple_return_steps(bars).select("ticker", "Date", "daily_return", WEIGHT)
    steps = join_small(steps, universe, "ticker", max_rows=10 * UNIVERSE_SIZE)
    return steps.groupBy("idx", "Date").agg(
        (F.sum(F.col("daily_return") * F.col(WEIGHT)) / F.sum(WEIGHT)).alias("r")
    )


def _pair_sums_for(size: int):
    def pair_sums(block: pd.DataFrame) -> pd.DataFrame:
        dates = {d: n for n, d in enumerate(sorted(block["Date"].unique()))}
        rows = block["Date"].map(dates).to_numpy()
        cols = block["idx"].to_numpy()
        x = np.zeros((len(dates), size))
        m = np.zeros((len(dates), size))
        x[rows, cols] = block["r"].to_numpy()
        m[rows, cols] = 1.0
        x2 = x * x
        n = m.T @ m
        sx = x.T @ m
        sxx = x2.T @ m
        sxy = x.T @ x
        i, j = np.triu_indices(size, k=1)
        keep = n[i, j] > 0
        i, j = i[keep], j[keep]
        return pd.DataFrame(
            {
                "i": i.astype("int32"),
                "j": j.astype("int32"),
                "n": n[i, j].astype("int64"),
                "sx": sx[i, j],
                "sy": sx[j, i],
                "sxx": sxx[i, j],
                "syy": sxx[j, i],
                "sxy": sxy[i, j],
            }
        )

    return pair_sums


def pair_statistics(returns: DataFrame, size: int = UNIVERSE_SIZE) -> DataFrame:
    """Per pair i < j: n common dates and the sums needed for their correlation."""
    by_year = returns.withColumn("_year", F.year("Date"))
    partial = by_year.groupBy("_year").applyInPandas(_pair_sums_for(size), schema=PAIR_SUMS_SCHEMA)
    return partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])


def correlation_from_sums() -> F.Column:
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def return_correlation_pairs(
    bars: DataFrame, k: int = UNIVERSE_SIZE, min_dates: int = MIN_COMMON_DATES, universe: DataFrame | None = None
) -> DataFrame:
    """Pearson correlation of daily returns for every pair of the k most traded tickers.

    One row per pair ticker_a < ticker_b (binary order) with at least
    ``min_dates`` dates on which both have a return: ticker_a, ticker_b, n,
    correlation (null when either variance is zero).  ``universe`` is the result
    of :func:`most_traded` where the caller has it already.
    """
    universe = most_traded(bars, k) if universe is None else universe
    stats = pair_statistics(daily_ticker_returns(bars, universe), k).where(F.col("n") >= min_dates)
    names = F.broadcast(universe)
    named = stats.join(names.select(F.col("idx").alias("i"), F.col("ticker").alias("_ti")), "i").join(
        names.select(F.col("idx").alias("j"), F.col("ticker").alias("_tj")), "j"
    )
    lo = F.when(F.col("_ti") < F.col("_tj"), F.col("_ti")).otherwise(F.col("_tj"))
    hi = F.when(F.col("_ti") < F.col("_tj"), F.col("_tj")).otherwise(F.col("_ti"))
    return named.select(
        lo.alias("ticker_a"), hi.alias("ticker_b"), F.col("n").cast("long").alias("n"), correlation_from_sums().alias("correlation")
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Each
    round every node takes the smallest label among itself and its neighbours
    (a join and a grouped minimum); rounds stop when no label changes.  Labels
    are checkpointed every few rounds so the plan does not grow with the number
    of rounds.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Materialise the graph once: each round then reads it instead of recomputing it.
    both = both.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for round_no in range(max_rounds):
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        updated = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        if round_no % 4 == 3:
            updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        if changed.isEmpty():
            return updated
        labels = updated
    raise RuntimeError("connected components did not converge")


def correlated_ticker_groups(bars: DataFrame, threshold: float = LINK_CORRELATION) -> DataFrame:
    """Groups of the most traded tickers linked by correlation >= ``threshold``.

    One row per universe ticker: ticker, group_id (smallest ticker of its
    connected component, binary order), group_size.  Isolated tickers form
    groups of one.
    """
    universe = most_traded(bars)
    pairs = return_correlation_pairs(bars, universe=universe).where(F.col("correlation") >= threshold)
    edges = pairs.select(F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst"))
    labels = connected_components(universe.select(F.col("ticker").alias("node")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("ticker"), F.col("label").alias("group_id"), "group_size")


def ticker_features(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Per ticker with at least ``min_returns`` returns: x1 = mean return %, x2 = stddev %."""
    stats = simple_return_steps(bars).groupBy("ticker").agg(
        step_count().alias("_n"),
        (step_mean("daily_return") * 100).alias("x1"),
        (step_stddev("daily_return") * 100).alias("x2"),
    )
    return stats.where((F.col("_n") >= min_returns) & F.col("x2").isNotNull()).select("ticker", "x1", "x2")


def _nearest(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    best = None
    best_d = None
    for c, (cx, cy) in enumerate(centres):
        d = (F.col("x1") - F.lit(cx)) ** 2 + (F.col("x2") - F.lit(cy)) ** 2
        if best is None:
            best, best_d = F.lit(c), d
        else:
            best = F.when(d < best_d, F.lit(c)).otherwise(best)
            best_d = F.least(d, best_d)
    return points.withColumn("cluster", best.cast("int"))


def _distance_to_own(assigned: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    cx = F.lit(None).cast("double")
    cy = F.lit(None).cast("double")
    for c, (x, y) in enumerate(centres):
        cx = F.when(F.col("cluster") == c, F.lit(x)).otherwise(cx)
        cy = F.when(F.col("cluster") == c, F.lit(y)).otherwise(cy)
    return assigned.withColumn("_d", (F.col("x1") - cx) ** 2 + (F.col("x2") - cy) ** 2)


def kmeans_ticker_clusters(bars: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Cluster tickers by (mean return, volatility) into min(k, tickers) groups.

    Spark ML's k-means gives the starting centres; Lloyd rounds (assign to the
    nearest centre, move each centre to the mean of its members) then run as
    DataFrame aggregates until no ticker changes cluster, so every ticker's own
    centre is its nearest.  An emptied cluster restarts from the point farthest
    from its centre.  With fewer different points than groups, each point is a
    centre and some of its tickers get groups of their own.  Not settling within
    ``max_rounds`` is an error.  Output: ticker, x1, x2, cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per ticker, read by every round: materialise it once.
    checkpoint_root(bars.sparkSession)
    features = ticker_features(bars).checkpoint()
    n = features.count()
    if n == 0:
        return features.withColumn("cluster", F.lit(0))
    k = min(k, n)
    points = features.groupBy("x1", "x2").agg(F.min("ticker").alias("ticker")).orderBy("x1", "x2").limit(k).collect()
    if len(points) < k:
        firsts = [p["ticker"] for p in points]
        alone = features.where(~F.col("ticker").isin(firsts)).orderBy("ticker").limit(k - len(points)).collect()
        own = F.lit(None).cast("int")
        for c, row in enumerate(alone, start=len(points)):
            own = F.when(F.col("ticker") == row["ticker"], c).otherwise(own)
        assigned = _nearest(features, [(p["x1"], p["x2"]) for p in points])
        return assigned.withColumn("cluster", F.coalesce(own, "cluster"))
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    # The model may find fewer centres than asked for; any further points do as a start.
    centres += [(p["x1"], p["x2"]) for p in points if (p["x1"], p["x2"]) not in centres][: k - len(centres)]
    assigned = _nearest(features, centres)
    for _ in range(max_rounds):
        means = assigned.groupBy("cluster").agg(F.avg("x1").alias("cx"), F.avg("x2").alias("cy")).collect()
        stats = {r["cluster"]: (r["cx"], r["cy"]) for r in means}
        new_centres = [stats.get(c, centres[c]) for c in range(k)]
        empty = [c for c in range(k) if c not in stats]
        if empty:
            # Restart an emptied cluster at the ticker farthest from its own centre.
            own = _distance_to_own(assigned, new_centres)
            far = own.orderBy(F.col("_d").desc(), F.col("ticker").asc()).first()
            new_centres[empty[0]] = (far["x1"], far["x2"])
        reassigned = _nearest(features, new_centres)
        moved = reassigned.alias("a").join(assigned.alias("b"), "ticker").where(F.col("a.cluster") != F.col("b.cluster"))
        stable = not empty and moved.isEmpty()
        centres, assigned = new_centres, reassigned
        if stable:
            return assigned.select("ticker", "x1", "x2", "cluster")
    raise RuntimeError(f"tickers still change cluster after {max_rounds} rounds")


def bar_anomaly_scores(bars: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each bar for how unusual its return, range and volume are for its ticker.

    Per ticker, robust centres and spreads (median and median absolute
    deviation, from Spark's percentile sketch) are taken for the log return,
    the intraday range ``ln(high / low)`` and ``ln(volume)``.  Each bar gets
    the absolute robust z-score of each measure, ``score`` = the largest, and
    ``flagged`` when the score exceeds ``threshold`` or the bar is internally
    inconsistent (high below low, close outside [low, high], close missing or not
    positive).  Where over half of a ticker's values are equal, the mean absolute
    deviation stands in for the median one, so a jump in a flat series stands out.
    A repeated bar counts once, and its score doesn't depend on how often it came.
    Output: ticker, Date, close, return_z, range_z, volume_z, score, flagged.
    """
    steps = log_return_steps(bars).select("ticker", "Date", "close", "daily_return")
    measures = collapse_copies(bars).select(
        "ticker",
        "Date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.when((F.col("high") > 0) & (F.col("low") > 0), F.ln(F.col("high") / F.col("low"))).alias("_range"),
        F.when(F.col("volume") > 0, F.ln(F.col("volume").cast("double"))).alias("_lvol"),
        F.col(COPIES).alias(WEIGHT),
    )
    # Further versions of a day's bar follow the first, so the largest step is the one from the day before.
    returns = steps.groupBy("ticker", "Date", "close").agg(F.max_by("daily_return", F.abs("daily_return")).alias("_ret"))
    # Three passes (centres, spreads, scores) read the measures: write them down once.
    rows = stage_table(measures.join(returns, ["ticker", "Date", "close"], "left"), "bar-measures")

    def robust(col: str) -> list[F.Column]:
        med = F.percentile_approx(col, 0.5, 1000)
        return [med.alias(f"{col}_med")]

    centres = rows.groupBy("ticker").agg(*robust("_ret"), *robust("_range"), *robust("_lvol"))
    rows = join_small(rows, stage_table(centres, "bar-centres"), "ticker", "left")

    def spread(c: str) -> F.Column:
        # Factors that make either deviation the standard deviation of a normal distribution.
        off = F.abs(F.col(c) - F.col(f"{c}_med"))
        median = F.percentile_approx(off, 0.5, 1000) * 1.4826
        return F.when(median > 0, median).otherwise(F.avg(off) * 1.2533).alias(f"{c}_spread")

    spreads = rows.groupBy("ticker").agg(*[spread(c) for c in ("_ret", "_range", "_lvol")])
    rows = join_small(rows, stage_table(spreads, "bar-spreads"), "ticker", "left")

    def z(c: str) -> F.Column:
        scale = F.col(f"{c}_spread")
        return F.when(scale > 0, F.abs(F.col(c) - F.col(f"{c}_med")) / scale)

    rows = rows.select(
        "ticker", "Date", "close", "high", "low", WEIGHT,
        z("_ret").alias("return_z"), z("_range").alias("range_z"), z("_lvol").alias("volume_z"),
    )
    score = F.greatest("return_z", "range_z", "volume_z")
    broken = ~value_present(F.col("close")) | (F.col("high") < F.col("low")) | (F.col("close") > F.col("high")) | (F.col("close") < F.col("low")) | (F.col("close") <= 0)
    return expand_steps(rows).select(
        "ticker", "Date", "close", "return_z", "range_z", "volume_z", score.alias("score"),
        (F.coalesce(score > threshold, F.lit(False)) | F.coalesce(broken, F.lit(False))).alias("flagged"),
    )


def return_pca(bars: DataFrame, k: int = UNIVERSE_SIZE, components: int = 5, min_dates: int = MIN_COMMON_DATES) -> DataFrame:
    """Principal components of the correlation matrix of the most traded tickers' returns.

    The pairwise-complete correlation matrix (U x U, from the same summed
    matrix products as :func:`return_correlation_pairs`; pairs with fewer
    than ``min_dates`` common dates count as uncorrelated) is a bounded aggregate; its eigen-decomposition runs on the Spark driver.
    Output: one row per component and ticker: component (1-based),
    explained_variance (share of the total), ticker, loading.
    """
    spark = bars.sparkSession
    universe = most_traded(bars, k)
    names = {r["idx"]: r["ticker"] for r in universe.collect()}
    size = len(names)
    stats = pair_statistics(daily_ticker_returns(bars, universe), k).where(F.col("n") >= min_dates)
    corr = np.eye(size)
    for r in stats.select("i", "j", correlation_from_sums().alias("c")).collect():
        c = 0.0 if r["c"] is None else r["c"]
        corr[r["i"], r["j"]] = corr[r["j"], r["i"]] = c
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1][:components]
    total = float(np.sum(np.clip(values, 0, None))) or 1.0
    rows = []
    for rank, e in enumerate(order, start=1):
        v = vectors[:, e]
        sign = 1.0 if v[np.argmax(np.abs(v))] >= 0 else -1.0
        for i in range(size):
            rows.append((rank, float(max(values[e], 0.0)) / total, names[i], float(sign * v[i])))
    schema = "component int, explained_variance double, ticker string, loading double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_return_correlation_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return correlations among the 200 most traded tickers."""
    return return_correlation_pairs(read_price_bars(spark, tables))


def run_correlated_ticker_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of strongly correlated most-traded tickers."""
    return correlated_ticker_groups(read_price_bars(spark, tables))


def run_kmeans_ticker_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of tickers by mean return and volatility."""
    return kmeans_ticker_clusters(read_price_bars(spark, tables))


def run_bar_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Robust anomaly scores of every bar."""
    return bar_anomaly_scores(read_price_bars(spark, tables))


def run_return_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Leading principal components of the most traded tickers' returns."""
    return return_pca(read_price_bars(spark, tables))
