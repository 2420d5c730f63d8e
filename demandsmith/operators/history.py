"""From raw site reports to the weekly SKU history.

Sites send one report per SKU and week, may send it again later with other
figures, and sometimes repeat a row exactly. The history counts, for each
site, SKU and week, the report(s) with the latest ``Loaded_At`` once, sums
them over sites, and fills every SKU's missing weeks with zero sales.

Plan shape: reports are dealt out once, by site, SKU and week, and one sort
finds the latest ones and their copies; such groups are small, and a large one
goes to disk. Reading tasks keep no reports in memory, however large their
part of the table is. The sum over sites is a hash aggregate with map-side
combine, so a SKU sold at every site does not skew. The week grid is generated
per SKU from two scalar subqueries, so no join or cross product is needed, and
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.functions.columns import normalize_sku

REPORT_COLUMNS = ("Site", "SKU", "Date", "Sales", "Promo_Flag", "Marketing_Spend", "Loaded_At")
HISTORY_COLUMNS = ("Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend")


def _reason(df: DataFrame):
    sku = normalize_sku("SKU")
    return (F.when(F.col("Date").isNull(), F.lit("missing_date"))
            .when(F.col("SKU").isNull() | (sku == ""), F.lit("missing_sku")))


def quarantined_reports(site_sales: DataFrame) -> DataFrame:
    """Rows that cannot enter the history, with the reason they were set aside."""
    return (site_sales.withColumn("reason", _reason(site_sales))
            .where(F.col("reason").isNotNull()))


def valid_reports(site_sales: DataFrame) -> DataFrame:
    """Reports with a Date and a non-blank SKU, the SKU trimmed and upper-cased."""
    return (site_sales.where(F.col("Date").isNotNull() & F.col("SKU").isNotNull())
            .withColumn("SKU", normalize_sku("SKU"))
            .where(F.col("SKU") != "")
            .select(*REPORT_COLUMNS))


def current_reports(valid: DataFrame, *dealt_by: str) -> DataFrame:
    """Distinct reports that carry the latest ``Loaded_At`` of their site, SKU and week.

    One sort finds both: copies lie side by side and share a rank, but not a row number.
    Reports that are dealt out already name the columns in ``dealt_by``; these must follow from the key, and stay in the result.
    """
    key = dict.fromkeys((*dealt_by, "Site", "SKU", "Date"))
    by_load = Window.partitionBy(*key).orderBy(F.desc("Loaded_At"), "Sales", "Promo_Flag", "Marketing_Spend")
    return (valid.select(*dict.fromkeys((*REPORT_COLUMNS, *dealt_by)))
            .withColumns({"_latest": F.first("Loaded_At").over(by_load), "_copy": F.row_number().over(by_load) - F.rank().over(by_load)})
            .where((F.col("Loaded_At") == F.col("_latest")) & (F.col("_copy") == 0))
            .drop("_latest", "_copy"))


def latest_report_per_key(reports: DataFrame, *dealt_by: str) -> DataFrame:
    """One report per site, SKU and week: the latest load wins.

    Reports are dealt out before they are compared, as nearly every one has a key of its own.
    Reports that already are name the columns in ``dealt_by``; these must follow from the key, and stay in the result.

    Ties on ``Loaded_At`` go to the largest Sales (null lowest), then
    Promo_Flag, then Marketing_Spend. ``max`` of a struct is associative,
    commutative and idempotent, so merging batches in any order and any
    number of times gives the same table. ``reports`` may lack the last of these
    columns; those that it has get the same values without them.
    """
    figures = [c for c in ("Sales", "Promo_Flag", "Marketing_Spend") if c in reports.columns]
    best = F.max(F.struct("Loaded_At", *figures)).alias("_b")
    key = ("Site", "SKU", "Date")
    dealt = reports if dealt_by else reports.repartition(*key)
    return (dealt.groupBy(*dict.fromkeys((*dealt_by, *key))).agg(best)
            .select(*dict.fromkeys((*key, *dealt_by)), *[f"_b.{c}" for c in figures], "_b.Loaded_At"))


def week_grid(skus: DataFrame, first_week, last_week) -> DataFrame:
    """Every SKU of ``skus`` paired with each week from ``first_week`` to ``last_week``.

    The list of SKUs is small beside the grid. Without a number of partitions, adaptive
    execution would join it into one, and a single task would make the whole grid.
    """
    tasks = int(skus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return skus.repartition(tasks).select(
        "SKU", F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("Date"))


def sum_reports_over_sites(reports: DataFrame, grid: DataFrame) -> DataFrame:
    """Sums counted reports by SKU and week; grid rows give the zero weeks.

    Grid rows enter the same aggregate as reports, marked as not a report, so
    the zero fill needs no join.
    """
    rep = reports.select("SKU", "Date", "Sales", "Promo_Flag", "Marketing_Spend",
                         F.lit(1).alias("_is_report"))
    pad = grid.select("SKU", "Date",
                      F.lit(None).cast("long").alias("Sales"),
                      F.lit(None).cast("int").alias("Promo_Flag"),
                      F.lit(None).cast("long").alias("Marketing_Spend"),
                      F.lit(0).alias("_is_report"))
    agg = rep.unionByName(pad).groupBy("SKU", "Date").agg(
        F.sum("_is_report").alias("_reports"),
        F.sum("Sales").alias("_sales"),
        F.count("Sales").alias("_sales_n"),
        F.max(F.when(F.col("Promo_Flag") == 1, F.lit(1))).alias("_promo"),
        F.sum("Marketing_Spend").alias("_spend"),
    )
    return agg.select(
        "Date", "SKU",
        F.when(F.col("_reports") == 0, F.lit(0).cast("long"))
         .when(F.col("_sales_n") == 0, F.lit(None).cast("long"))
         .otherwise(F.col("_sales")).cast("long").alias("Sales"),
        F.coalesce(F.col("_promo"), F.lit(0)).cast("int").alias("Promo_Flag"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("long").alias("Marketing_Spend"),
    )


def full_grid(valid: DataFrame) -> DataFrame:
    """Every SKU of ``valid`` in every week of their common span.

    Both come from one aggregate by SKU, which reads two columns and combines
    map-side; the overall span is taken from its result, and naming each SKU's own
    bounds in the grid lets Spark use that result twice.
    """
    skus = valid.groupBy("SKU").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    span = skus.agg(F.struct(F.min("lo").alias("lo"), F.max("hi").alias("hi"))).scalar()
    return week_grid(skus, F.least(span["lo"], "lo"), F.greatest(span["hi"], "hi"))


def history_from_current(current: DataFrame, valid: DataFrame) -> DataFrame:
    """The history from counted reports; ``valid`` supplies the SKUs and the week span."""
    return sum_reports_over_sites(current, full_grid(valid))


def weekly_sales_panel(site_sales: DataFrame) -> DataFrame:
    """The weekly history: one row per SKU and week over the whole span of weeks.

    ``Sales`` sums the counted reports (null when all their Sales are null, 0
    when the SKU has no report that week); ``Promo_Flag`` is 1 if any counted
    report has 1; ``Marketing_Spend`` sums with nulls ignored.
    """
    valid = valid_reports(site_sales)
    return history_from_current(current_reports(valid), valid)


# Reference SQL (DuckDB) for the weekly history, over the raw ``site_sales`` table.
WEEKLY_SALES_PANEL_SQL = r"""
WITH valid AS (
  SELECT Site, upper(trim(SKU, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS SKU, Date, Sales,
         Promo_Flag, Marketing_Spend, Loaded_At
  FROM site_sales
  WHERE Date IS NOT NULL AND SKU IS NOT NULL AND trim(SKU, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> ''
), dedup AS (SELECT DISTINCT * FROM valid),
cur AS (SELECT * FROM dedup QUALIFY Loaded_At = max(Loaded_At) OVER (PARTITION BY Site, SKU, Date)),
weeks AS (
  SELECT CAST(unnest(generate_series((SELECT min(Date) FROM valid), (SELECT max(Date) FROM valid),
                                     INTERVAL 7 DAY)) AS DATE) AS Date
),
skus AS (SELECT DISTINCT SKU FROM cur),
agg AS (
  SELECT SKU, Date, sum(Sales) AS s, count(Sales) AS c,
         max(CASE WHEN Promo_Flag = 1 THEN 1 END) AS p, sum(Marketing_Spend) AS m
  FROM cur GROUP BY SKU, Date
)
SELECT w.Date, k.SKU,
       CAST(CASE WHEN a.SKU IS NULL THEN 0 WHEN a.c = 0 THEN NULL ELSE a.s END AS BIGINT) AS Sales,
       CAST(coalesce(a.p, 0) AS INTEGER) AS Promo_Flag,
       CAST(coalesce(a.m, 0) AS BIGINT) AS Marketing_Spend
FROM skus k CROSS JOIN weeks w LEFT JOIN agg a ON a.SKU = k.SKU AND a.Date = w.Date
"""

# Reference SQL (DuckDB) for the table of current reports.
UPSERT_SITE_REPORTS_SQL = r"""
WITH valid AS (
  SELECT Site, upper(trim(SKU, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS SKU, Date, Sales,
         Promo_Flag, Marketing_Spend, Loaded_At
  FROM site_sales
  WHERE Date IS NOT NULL AND SKU IS NOT NULL AND trim(SKU, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> ''
)
SELECT Site, SKU, Date, Sales, Promo_Flag, Marketing_Spend, Loaded_At FROM valid
QUALIFY row_number() OVER (PARTITION BY Site, SKU, Date
  ORDER BY Loaded_At DESC, Sales DESC NULLS LAST, Promo_Flag DESC NULLS LAST,
           Marketing_Spend DESC NULLS LAST) = 1
"""


def with_history(sql: str) -> str:
    """Reference SQL over the weekly history, available as ``history``."""
    return f"WITH history AS ({WEEKLY_SALES_PANEL_SQL}) {sql}"
