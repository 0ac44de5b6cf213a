"""Ingestion jobs: landing the movement extract, quality reports and daily demand."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RUN, WeeklyRun
from shelfcast.functions.dates import lit_date, parse_day, utc_day, utc_midnight_seconds
from shelfcast.operators import demand as demand_ops
from shelfcast.operators import ingest as ingest_ops
from shelfcast.operators import panel as panel_ops
from shelfcast.plans.common import clean_movements
from shelfcast.plans.common import daily_demand as _daily_demand
from shelfcast.session import output_path
from shelfcast.sources.database import shape_extract
from shelfcast.sources.tables import Tables


def ingest_movements(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Land the raw extract as a clean, deduplicated table and a quarantine of unusable rows.

    Both tables come from one scan and one deduplication of the extract and
    are written together under ``<output>/movements/part={clean,quarantine}``,
    replacing the previous load; rerunning gives the same tables. Returns the
    clean table read back.
    """
    root = output_path(spark, data_dir, "movements")
    ingest_ops.landed(Tables(spark, data_dir).movements, run.span_start, run.as_of).write.mode(
        "overwrite"
    ).partitionBy("part").parquet(root)
    return spark.read.parquet(root).where(F.col("part") == "clean").select(*ingest_ops.CLEAN_COLUMNS)


def landed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written by the last :func:`ingest_movements`: ``movement_id, reason``."""
    root = output_path(spark, data_dir, "movements")
    return spark.read.parquet(root).where(F.col("part") == "quarantine").select("movement_id", "reason")


def quarantine(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Rows left out of the clean table, one per movement_id, with the first failing reason."""
    return ingest_ops.ingest(Tables(spark, data_dir).movements, run.span_start, run.as_of)[1]


def clean_table(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The clean movement table (one row per movement_id), not persisted."""
    return ingest_ops.ingest(Tables(spark, data_dir).movements, run.span_start, run.as_of)[0]


def extract_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement extract with declared types and a parsed stock day, every source row kept.

    This reads the parquet landing of the extract; ``sources.database
    .read_jdbc_movements`` reads the same extract from the shop database in
    parallel ranges of movement_id and shapes it identically.
    """
    return shape_extract(Tables(spark, data_dir).movements)


def movement_quality_report(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Counts of the problems in the raw extract, one row per check (``check_name, n``)."""
    t = Tables(spark, data_dir)
    raw = t.movements
    # Copies are whole-row equal, so grouping by every used column is grouping by movement_id;
    # a hash aggregate with a count, partial on the map side, and no sort.
    per_id = raw.groupBy("movement_id", "cmp_cd", "stor_cd", "item_cd", "stock_dt", "go_qty", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    checked = per_id.select(
        "movement_id",
        "copies",
        "go_qty",
        "loaded_at",
        ingest_ops.norm_code(F.col("stor_cd")).alias("stor_norm"),
        ((F.col("stor_cd") != ingest_ops.norm_code(F.col("stor_cd")))
         | (F.col("item_cd") != ingest_ops.norm_code(F.col("item_cd")))).alias("drift"),
        parse_day(F.col("stock_dt")).alias("dt"),
    ).withColumn("reason", ingest_ops.reason(run.span_start, run.as_of))
    stores = t.store_master.select(ingest_ops.norm_code(F.col("stor_cd")).alias("_known")).distinct()
    checked = checked.join(stores, checked["stor_norm"] == stores["_known"], "left")
    late = (
        F.col("dt").isNotNull()
        & (F.unix_seconds(F.col("loaded_at")) > utc_midnight_seconds(F.col("dt"), 2))
    )
    counts = checked.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(F.col("reason") == "out_of_range").alias("out_of_range"),
        F.count_if(F.col("reason") == "null_qty").alias("null_qty"),
        F.count_if(F.col("go_qty") <= 0).alias("nonpositive_qty"),
        F.count_if(F.coalesce(F.col("drift"), F.lit(False))).alias("code_drift"),
        F.count_if(F.col("_known").isNull()).alias("unknown_store"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_ids"))
    names = ["rows", "distinct_ids", "repeated_rows", "bad_date", "out_of_range", "null_qty",
             "nonpositive_qty", "code_drift", "unknown_store", "late"]
    stack = "stack({}, {}) as (check_name, n)".format(
        len(names), ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    )
    return counts.selectExpr(stack)


def late_arrival_report(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Per UTC load day: movements loaded, those concerning days 2+ days past, the oldest day."""
    clean = clean_table(spark, data_dir, run).withColumn("load_day", utc_day(F.col("loaded_at")))
    return clean.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dt") <= F.date_sub(F.col("load_day"), 2)).alias("n_late"),
        F.min("dt").alias("oldest_dt"),
    )


def positive_only(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Clean movements with a positive quantity."""
    clean = clean_table(spark, data_dir, run)
    return demand_ops.positive_only(clean).select("movement_id", "stor_cd", "item_cd", "dt", "go_qty")


def item_remap(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Clean movements with retired item codes folded into their successors."""
    t = Tables(spark, data_dir)
    rows = clean_table(spark, data_dir, run).select("movement_id", "stor_cd", "item_cd", "dt", "go_qty")
    return demand_ops.item_remap(rows, t.item_map, flag="remapped")


def scope_filter(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Clean movements inside the forecast's scope of company, dates, stores and items."""
    t = Tables(spark, data_dir)
    kept = demand_ops.scope_filter(
        clean_table(spark, data_dir, run), t.store_master, t.item_master, t.item_map, run.company, run.span_start
    )
    return kept.select("movement_id", "stor_cd", "item_cd", "dt", "go_qty")


def daily_demand(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Positive goods-out per store, item and day of the forecast company, retired codes folded."""
    return _daily_demand(spark, data_dir, run)


def cap_quantity(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Daily demand with the capped quantity ``go_qty_over``."""
    return demand_ops.cap_quantity(_daily_demand(spark, data_dir, run), run.cap_threshold, run.cap_value)


def running_total(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Running total of daily demand per series over demand days."""
    return demand_ops.running_total(_daily_demand(spark, data_dir, run))


def running_total_capped(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Running total of capped daily demand per series over demand days."""
    capped = cap_quantity(spark, data_dir, run)
    out = demand_ops.running_total(capped, "go_qty_over", "go_qty_cs_over")
    return out.select("stor_cd", "item_cd", "dt", "go_qty_over", "go_qty_cs_over")


def densify(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Every day of each series from its first demand day to the as-of day."""
    return panel_ops.densify(_daily_demand(spark, data_dir, run), run.as_of)


def forward_fill(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Densified days with both running totals carried across inserted days."""
    daily = _daily_demand(spark, data_dir, run)
    dense = panel_ops.densify(daily, run.as_of)
    capped = demand_ops.cap_quantity(daily, run.cap_threshold, run.cap_value)
    totals = demand_ops.running_total(demand_ops.running_total(capped), "go_qty_over", "go_qty_cs_over")
    with_totals = dense.join(
        totals.select("stor_cd", "item_cd", "dt", "go_qty_cs", "go_qty_cs_over"), ["stor_cd", "item_cd", "dt"], "left"
    )
    filled = panel_ops.forward_fill(with_totals, ["go_qty_cs", "go_qty_cs_over"])
    return filled.select("stor_cd", "item_cd", "dt", "go_qty_cs", "go_qty_cs_over")


def series_grid(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Every distinct store against every distinct item, with the pair's number of demand days."""
    daily = _daily_demand(spark, data_dir, run)
    per_pair = daily.groupBy("stor_cd", "item_cd").agg(F.count(F.lit(1)).alias("n_days"))
    grid = per_pair.select("stor_cd").distinct().crossJoin(per_pair.select("item_cd").distinct())
    joined = grid.join(per_pair, ["stor_cd", "item_cd"], "left")
    return joined.select(
        "stor_cd",
        "item_cd",
        F.col("n_days").isNotNull().alias("has_rows"),
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
    )


def top_items_by_store(
    spark: SparkSession,
    data_dir: str,
    run: WeeklyRun = DEFAULT_RUN,
    days: int = 28,
    top: int = 3,
) -> DataFrame:
    """The best-selling items of each store over the last ``days`` days (ties by item code)."""
    end = run.as_of
    start = end - _dt.timedelta(days=days - 1)
    daily = _daily_demand(spark, data_dir, run).where(F.col("dt").between(lit_date(start), lit_date(end)))
    per_item = daily.groupBy("stor_cd", "item_cd").agg(F.sum("go_qty").alias("qty"))
    w = Window.partitionBy("stor_cd").orderBy(F.col("qty").desc(), F.col("item_cd").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("stor_cd", F.col("rank").cast("int"), "item_cd", "qty")


# Expected results as SQL (DuckDB, over the tables registered as views under their names)
# stating what the jobs above return; tests compare the jobs with it.

CLEAN_MOVEMENTS_SQL = """
WITH parsed AS (
  SELECT movement_id, cmp_cd, upper(trim(stor_cd)) AS stor_cd, upper(trim(item_cd)) AS item_cd,
         coalesce(CASE WHEN regexp_full_match(trim(stock_dt), '[0-9]{8}')
                       THEN try_strptime(trim(stock_dt), '%Y%m%d') END,
                  CASE WHEN regexp_full_match(trim(stock_dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(trim(stock_dt), '%Y-%m-%d') END)::DATE AS dt,
         go_qty, adj_qty, loaded_at
  FROM movements
)
SELECT DISTINCT ON (movement_id) movement_id, cmp_cd, stor_cd, item_cd, dt, go_qty, adj_qty, loaded_at
FROM parsed
WHERE dt BETWEEN DATE '2022-01-01' AND DATE '2024-06-30' AND go_qty IS NOT NULL
ORDER BY movement_id
"""

QUARANTINE_SQL = """
WITH parsed AS (
  SELECT movement_id, go_qty,
         coalesce(CASE WHEN regexp_full_match(trim(stock_dt), '[0-9]{8}')
                       THEN try_strptime(trim(stock_dt), '%Y%m%d') END,
                  CASE WHEN regexp_full_match(trim(stock_dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(trim(stock_dt), '%Y-%m-%d') END)::DATE AS dt
  FROM movements
)
SELECT DISTINCT movement_id,
       CASE WHEN dt IS NULL THEN 'bad_date'
            WHEN dt NOT BETWEEN DATE '2022-01-01' AND DATE '2024-06-30' THEN 'out_of_range'
            ELSE 'null_qty' END AS reason
FROM parsed
WHERE dt IS NULL OR dt NOT BETWEEN DATE '2022-01-01' AND DATE '2024-06-30' OR go_qty IS NULL
"""

DAILY_DEMAND_SQL = f"""
WITH clean AS ({CLEAN_MOVEMENTS_SQL}),
remap AS (SELECT DISTINCT upper(trim(old_item_cd)) AS old_cd, upper(trim(new_item_cd)) AS new_cd FROM item_map)
SELECT c.stor_cd, coalesce(r.new_cd, c.item_cd) AS item_cd, c.dt, sum(c.go_qty)::BIGINT AS go_qty
FROM clean c LEFT JOIN remap r ON c.item_cd = r.old_cd
WHERE upper(trim(c.cmp_cd)) = 'KRA' AND c.go_qty > 0
GROUP BY ALL
"""

POSITIVE_ONLY_SQL = f"""
SELECT movement_id, stor_cd, item_cd, dt, go_qty FROM ({CLEAN_MOVEMENTS_SQL}) WHERE go_qty > 0
"""

ITEM_REMAP_SQL = f"""
WITH remap AS (SELECT DISTINCT upper(trim(old_item_cd)) AS old_cd, upper(trim(new_item_cd)) AS new_cd FROM item_map)
SELECT c.movement_id, c.stor_cd, coalesce(r.new_cd, c.item_cd) AS item_cd, c.dt, c.go_qty,
       r.new_cd IS NOT NULL AS remapped
FROM ({CLEAN_MOVEMENTS_SQL}) c LEFT JOIN remap r ON c.item_cd = r.old_cd
"""

SCOPE_FILTER_SQL = f"""
SELECT movement_id, stor_cd, item_cd, dt, go_qty FROM ({CLEAN_MOVEMENTS_SQL}) c
WHERE upper(trim(c.cmp_cd)) = 'KRA' AND c.dt >= DATE '2022-01-01'
  AND c.stor_cd IN (SELECT upper(trim(stor_cd)) FROM store_master WHERE upper(trim(cmp_cd)) = 'KRA')
  AND c.item_cd IN (SELECT upper(trim(item_cd)) FROM item_master WHERE active
                    UNION SELECT upper(trim(old_item_cd)) FROM item_map)
"""

CAP_QUANTITY_SQL = f"""
SELECT stor_cd, item_cd, dt, go_qty, CASE WHEN go_qty >= 3 THEN 2 ELSE go_qty END::BIGINT AS go_qty_over
FROM ({DAILY_DEMAND_SQL})
"""

RUNNING_TOTAL_SQL = f"""
SELECT stor_cd, item_cd, dt, go_qty,
       sum(go_qty) OVER (PARTITION BY stor_cd, item_cd ORDER BY dt)::BIGINT AS go_qty_cs
FROM ({DAILY_DEMAND_SQL})
"""

RUNNING_TOTAL_CAPPED_SQL = f"""
SELECT stor_cd, item_cd, dt, go_qty_over,
       sum(go_qty_over) OVER (PARTITION BY stor_cd, item_cd ORDER BY dt)::BIGINT AS go_qty_cs_over
FROM ({CAP_QUANTITY_SQL})
"""

SERIES_GRID_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL}),
n AS (SELECT stor_cd, item_cd, count(*) AS n_days FROM d GROUP BY ALL)
SELECT s.stor_cd, i.item_cd, n.n_days IS NOT NULL AS has_rows, coalesce(n.n_days, 0)::BIGINT AS n_days
FROM (SELECT DISTINCT stor_cd FROM d) s CROSS JOIN (SELECT DISTINCT item_cd FROM d) i
LEFT JOIN n ON n.stor_cd = s.stor_cd AND n.item_cd = i.item_cd
"""

TOP_ITEMS_BY_STORE_SQL = f"""
WITH totals AS (
  SELECT stor_cd, item_cd, sum(go_qty) AS qty FROM ({DAILY_DEMAND_SQL})
  WHERE dt BETWEEN DATE '2024-06-03' AND DATE '2024-06-30' GROUP BY ALL
), ranked AS (
  SELECT stor_cd, row_number() OVER (PARTITION BY stor_cd ORDER BY qty DESC, item_cd) AS rank, item_cd, qty
  FROM totals
)
SELECT stor_cd, rank::INT AS rank, item_cd, qty::BIGINT AS qty FROM ranked WHERE rank <= 3
"""
