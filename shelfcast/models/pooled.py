"""Gradient-boosted trees pooled over all series (Spark ML).

Trees cannot extrapolate a rising running total, so the model learns
*increases*: from the last ``lags`` daily increases up to a day ``t`` and the
step ``s`` it predicts the increase from ``t`` to ``t + s`` (Friedman,
"Greedy Function Approximation", 2001). The categorical variant adds the
store's and the item's mean daily capped demand over the days strictly before
``t`` (target statistics from earlier dates only, as in Prokhorenkova et al.,
"CatBoost", 2018). Trees tell at most ``maxBins`` values of a feature apart, so
each mean is replaced by its quantile bin before examples are merged.

Steps beyond ``CHUNK`` days are forecast in rounds: the forecast of one round
gives the daily increases that the next one starts from.

Several forecast start dates share one pass over the data: an example is
usable for a start date when its target day ``t + s`` lies before it, so
examples are merged per (feature vector, first usable start) and each start
date's training set is a cumulative sum of those merges. Squared-loss trees
only see per-feature-vector label sums and counts, so merging identical
examples (mean label, weight = count) yields the same trees from far fewer
rows. The per-start models are fitted concurrently from driver threads.

Days without demand repeat the day before, so a series is shuffled as one row
with the days that changed its total. Its examples are made and merged in the
task that holds it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import lit_date
from shelfcast.models.series import CHUNK
from shelfcast.session import cut_lineage, ship_package

SERIES = ["stor_cd", "item_cd"]
GBT_PARAMS = {"maxDepth": 5, "stepSize": 0.1, "maxBins": 32, "seed": 7}
TREES = 20
FIT_THREADS = 4
STATS = {"store_mean": "stor_cd", "item_mean": "item_cd"}
_EPOCH = _dt.date(1970, 1, 1)


def _bin_edges(stats: dict[str, DataFrame], before: _dt.date) -> dict[str, list[float]]:
    """Quantiles of each demand statistic over the series' days before ``before``, from a sketch."""
    shares = F.array(*[F.lit(k / GBT_PARAMS["maxBins"]) for k in range(1, GBT_PARAMS["maxBins"])])
    edges = {}
    for name, per_day in stats.items():
        seen = per_day.where(F.col("dt") < lit_date(before)).select(F.explode(F.array_repeat("before", F.col("series"))).alias("mean"))
        edges[name] = sorted(set(seen.agg(F.percentile_approx("mean", shares)).first()[0] or []))
    return edges


def _binned(stat: Column, edges: list[float]) -> Column:
    """The bin of a demand statistic, from 0 (also before any history)."""
    return sum((F.when(stat > edge, 1.0).otherwise(0.0) for edge in edges), F.lit(0.0))


def _demand_means(training: DataFrame, key: str) -> DataFrame:
    """Per key and day: ``series`` with that day and mean daily capped demand over earlier days (``before``) and up to the day (``upto``)."""
    per_day = training.groupBy(key, "dt").agg(
        F.sum("go_qty_over").cast("double").alias("_s"), F.count(F.lit(1)).alias("series")
    )
    w = Window.partitionBy(key).orderBy("dt")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        key, "dt", F.col("series").cast("int").alias("series"),
        (F.sum("_s").over(before) / F.sum("series").over(before)).alias("before"),
        (F.sum("_s").over(upto) / F.sum("series").over(upto)).alias("upto"),
    )


def _histories(training: DataFrame, first: _dt.date | None, target: str) -> DataFrame:
    """One row a series: the ``days`` on which its total changed, or its first one, and the ``totals`` from each of them on."""
    changes = training.where((F.col("go_qty_over") > 0) | (F.col("dt") == F.lit(first)))
    rows = F.sort_array(F.collect_list(F.struct("dt", F.col(target).cast("double").alias("total")))).alias("rows")
    return changes.groupBy(*SERIES).agg(rows).select(*SERIES, F.col("rows.dt").alias("days"), F.col("rows.total").alias("totals"))


def _each_day(rows: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Days since 1970 and totals of some series with one entry a day up to ``end``, and where each series begins."""
    day = rows.column("days").flatten().cast(pa.int32()).to_numpy().astype(np.int64)
    upto = np.cumsum(pc.list_value_length(rows.column("days")).to_numpy())
    following = np.append(day[1:], end + 1)
    following[upto - 1] = end + 1
    n_days = following - day
    first = np.cumsum(n_days) - n_days
    each = np.repeat(np.arange(len(day)), n_days)
    days = day[each] + np.arange(len(each)) - first[each]
    return days, rows.column("totals").flatten().to_numpy()[each], first[np.append(0, upto[:-1])]


def feature_names(lags: int, categorical: bool) -> list[str]:
    return [f"inc_{k}" for k in range(lags)] + ["step"] + (list(STATS) if categorical else [])


SERIES_AT_ONCE = 500  # whose examples are merged together


def _merged_by_cutoff(series: DataFrame, end: _dt.date, starts: list[_dt.date], lags: int, horizon: int, stats: list[str]) -> DataFrame:
    """Examples merged per feature vector and first usable start index ``k``.

    ``series`` are histories, with the bins of each statistic in ``stats`` for
    the last days up to ``end``. A day's examples for all steps stay in one
    row until they are merged. Days whose examples are all usable for the same
    start are merged with each other, the others (``day`` not null) by day.
    """
    last, cutoffs = (end - _EPOCH).days, np.array([(s - _EPOCH).days for s in starts])
    increases, sums = [f"inc_{k}" for k in range(lags)], [f"sum_{s}" for s in range(1, horizon + 1)]
    keys = [*increases, *stats, "start", "day"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SERIES_AT_ONCE):
                rows = batch.slice(at, SERIES_AT_ONCE)
                days, total, begin = _each_day(rows, last)
                length = np.diff(np.append(begin, len(days)))
                usable = (np.arange(len(days)) - np.repeat(begin, length) >= lags) & (days < min(last, cutoffs[-1] - 1))
                here = np.flatnonzero(usable)
                day, now = days[here], total[here]
                start = np.searchsorted(cutoffs, day + 1, "right")
                whole = np.minimum(cutoffs[start] - 1, last) - day >= horizon
                columns = {name: total[here - k] - total[here - k - 1] for k, name in enumerate(increases)}
                for name in stats:
                    bins = rows.column(name)
                    size = pc.fill_null(pc.list_value_length(bins), 0).to_numpy()
                    from_end = np.repeat(np.cumsum(size), length)[here] - 1 - (last - day)
                    known = np.repeat(size > 0, length)[here]
                    values = np.append(bins.flatten().to_numpy(), 0)
                    columns[name] = values[np.where(known, from_end, -1)].astype(float)
                columns |= {"start": start, "day": pa.array(day, pa.int64(), mask=whole)}
                for s, name in enumerate(sums, 1):
                    columns[name] = np.where(day + s <= last, total[np.minimum(here + s, len(total) - 1)] - now, 0.0)
                columns["n"] = np.ones(len(here), np.int64)
                merged = pa.table(columns).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in (*sums, "n")])
                merged = merged.select([*keys, *[f"{c}_sum" for c in (*sums, "n")]]).rename_columns([*keys, *sums, "n"])
                yield from merged.combine_chunks().to_batches()

    schema = ", ".join([*[f"{c} double" for c in (*increases, *stats)], "start long, day long", *[f"{c} double" for c in sums], "n long"])
    ship_package(series.sparkSession)
    merged = series.mapInArrow(merge, schema).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (*sums, "n")])
    steps = merged.select(*keys, "n", F.posexplode(F.array(*sums)).alias("pos", "label_sum")).withColumn("target", F.col("day") + F.col("pos") + 1)
    k = F.when(F.col("day").isNull(), F.col("start"))
    for i, cutoff in enumerate(cutoffs.tolist()):
        k = k.when((F.col("target") < cutoff) & (F.col("target") <= last), F.lit(i))
    feats = feature_names(lags, bool(stats))
    steps = steps.withColumns({"k": k, "step": (F.col("pos") + 1).cast("double")}).where(F.col("k").isNotNull())
    return steps.groupBy(*feats, "k").agg(F.sum("label_sum").alias("label_sum"), F.sum("n").alias("n"))


def _last_days(series: DataFrame, end: _dt.date, starts: list[_dt.date], lags: int, min_days: int) -> DataFrame:
    """Per start date, total and last increases of each series with enough days before it: ``dt`` is the day before the start."""
    last, wanted = (end - _EPOCH).days, [(s - _EPOCH).days - 1 for s in starts]
    schema = ", ".join(["stor_cd string, item_cd string, dt date, y double", *[f"inc_{k} double" for k in range(lags)]])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SERIES_AT_ONCE):
                rows = batch.slice(at, SERIES_AT_ONCE)
                days, total, begin = _each_day(rows, last)
                for day in wanted:
                    seen = day - days[begin]
                    own = np.flatnonzero((seen >= max(lags, min_days - 1)) & (day <= last))
                    here = begin[own] + seen[own]
                    columns = {c: rows.column(c).take(pa.array(own)) for c in SERIES}
                    columns |= {"dt": pa.array(np.full(len(own), day, np.int32)).cast(pa.date32()), "y": total[here]}
                    yield pa.RecordBatch.from_pydict(columns | {f"inc_{k}": total[here - k] - total[here - k - 1] for k in range(lags)})

    ship_package(series.sparkSession)
    return series.mapInArrow(pick, schema)


ROWS_PER_FIT_PARTITION = 200_000  # merged examples per partition while fitting


def _fit(train: DataFrame, features: list[str], trees: int):
    """Fit on merged examples, spread over as many partitions as their size needs.

    Tree fitting runs several small jobs per tree; a merged training set is
    usually small, and fewer partitions make every one of those jobs cheaper.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    data = assembler.transform(train).select("features", "label", "weight")
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_FIT_PARTITION))
    sized = data.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", maxIter=trees, **GBT_PARAMS).fit(sized)
    finally:
        sized.unpersist()


def pooled_gbt(training: DataFrame, starts: list[_dt.date] | _dt.date, horizon: int, lags: int, min_days: int,
               categorical: bool = False, target: str = "go_qty_cs_over", trees: int = TREES) -> DataFrame:
    """Tree forecasts per start date for every series with at least ``min_days`` training days before it.

    ``training`` must hold the days up to the day before the last start date.
    Returns ``start_date, stor_cd, item_cd, step, dt, pred, prev`` (cumulative
    forecast and the previous day's value; the last training total on step 1).
    """
    starts = sorted([starts] if isinstance(starts, _dt.date) else starts)
    feats = feature_names(lags, categorical)
    chunk = min(horizon, CHUNK)
    first, end = training.agg(F.min("dt"), F.max("dt")).first()
    series = cut_lineage(_histories(training, first, target))
    stats = {name: cut_lineage(_demand_means(training, key)) for name, key in STATS.items()} if categorical else {}
    edges = _bin_edges(stats, starts[0])
    examples = series
    for name, per_day in stats.items():  # each series takes along its store's and its item's bins, one a day
        bins = F.sort_array(F.collect_list(F.struct("dt", _binned(F.col("before"), edges[name]).cast("tinyint").alias("bin"))))
        examples = examples.join(per_day.groupBy(STATS[name]).agg(bins.alias(name)).withColumn(name, F.col(f"{name}.bin")), STATS[name], "left")
    merged = _merged_by_cutoff(examples, end or starts[-1], starts, lags, chunk, list(stats)).persist(StorageLevel.MEMORY_AND_DISK)

    def train_for(i: int) -> DataFrame:
        upto = merged.where(F.col("k") <= i).groupBy(*feats).agg(
            (F.sum("label_sum") / F.sum("n")).alias("label"), F.sum("n").cast("double").alias("weight")
        )
        return upto

    try:
        with ThreadPoolExecutor(max_workers=min(FIT_THREADS, len(starts))) as pool:
            models = list(pool.map(lambda i: _fit(train_for(i), feats, trees), range(len(starts))))
    finally:
        merged.unpersist()

    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    last_days = _last_days(series, end or starts[-1], starts, lags, min_days)
    for name, per_day in stats.items():
        mean = per_day.select(STATS[name], "dt", _binned(F.col("upto"), edges[name]).alias(name))
        last_days = last_days.join(mean, [STATS[name], "dt"], "left").fillna(0.0, [name])
    last_days = cut_lineage(last_days)  # one pass over the series for all start dates
    outputs = []
    for start, model in zip(starts, models, strict=True):
        last = last_days.where(F.col("dt") == lit_date(start - _dt.timedelta(days=1)))
        last = last.select(*SERIES, "y", *[f"inc_{j}" for j in range(lags)], *stats)
        for done in range(0, horizon, chunk):
            ahead = _one_round(last, model, assembler, chunk)
            outputs.append(ahead.select(lit_date(start).alias("start_date"), *SERIES, F.posexplode("path").alias("at", "pred"), F.col("path"), "y")
                           .where(F.col("at") < horizon - done)
                           .select("start_date", *SERIES, (F.col("at") + done + 1).alias("step"), "pred",
                                   F.when(F.col("at") == 0, F.col("y")).otherwise(F.get("path", F.col("at") - 1)).alias("prev")))
            if done + chunk < horizon:
                last = cut_lineage(_after_round(ahead, lags))
    rows = outputs[0]
    for o in outputs[1:]:
        rows = rows.unionByName(o)
    return rows.select("start_date", *SERIES, "step", F.date_add(F.col("start_date"), F.col("step") - 1).alias("dt"), "pred", "prev")


def _one_round(last: DataFrame, model: GBTRegressionModel, assembler: VectorAssembler, days: int) -> DataFrame:
    """Add ``path``, the forecast totals of the next ``days`` days, which never fall, to one row a series."""
    queries = last.select(F.struct(*last.columns).alias("last"), *last.columns, F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
    queries = queries.withColumn("step", F.col("step").cast("double"))
    scored = model.transform(assembler.transform(queries))
    ahead = scored.groupBy(*SERIES).agg(
        F.any_value("last").alias("last"), F.sort_array(F.collect_list(F.struct("step", "prediction"))).alias("ahead"),
    )
    highest = F.transform(F.col("ahead"), lambda x, i: F.greatest(F.lit(0.0), F.array_max(F.slice(F.col("ahead.prediction"), F.lit(1), i + 1))))
    return ahead.select("last.*", F.transform(highest, lambda x: F.col("last.y") + x).alias("path"))


def _after_round(ahead: DataFrame, lags: int) -> DataFrame:
    """The series as they stand after a round: the last total and the last daily increases come from the forecast."""
    path = F.concat(F.array("y"), "path")
    moved = {f"inc_{j}": F.element_at(path, -1 - j) - F.element_at(path, -2 - j) for j in range(lags)}
    return ahead.withColumns(moved | {"y": F.element_at("path", -1)}).drop("path")
