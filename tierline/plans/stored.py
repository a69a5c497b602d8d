"""Jobs over the store of published profile documents.

Calibration reads the stored profiles, limits each metric to its own
positive values, and turns percentiles, k-means centres and histograms into
suggested score thresholds. Rescoring applies the classifier to stored
documents under any settings, giving score 0 and the lowest tier to
documents whose inputs are unusable instead of stopping the run.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..config import DEFAULT_SCORING, Bands, ScoringConfig
from ..operators import calibration as ca
from ..operators.scoring import score_profiles, tier_transitions
from ..sources import profiles as sp
from ..sources import result_files as rf
from ..sources.tables import ErpTables
from .outputs import write_table


def _store(spark: SparkSession, root: str) -> DataFrame:
    return ErpTables(spark, root).profile_store


# --- populations -------------------------------------------------------------


def profiles_json_read(spark: SparkSession, root: str) -> DataFrame:
    return sp.read_profiles(_store(spark, root))


def revenue_population(spark: SparkSession, root: str) -> DataFrame:
    return sp.revenue_population(_store(spark, root))


def metric_population(spark: SparkSession, root: str) -> DataFrame:
    return sp.metric_population(_store(spark, root))


METRIC_ORDER = ["revenue", "units", "brands", "punctuality"]
PERCENTILES = {
    "revenue": [10, 25, 50, 75, 90, 95, 99],
    "units": [10, 25, 50, 75, 90, 95],
    "punctuality": [10, 25, 50, 75, 90, 95],
}
PCT_SCHEMA = StructType([StructField("metric", StringType()), StructField("p", IntegerType()), StructField("value", DoubleType())])


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return ca.summarize(sp.metric_values(_store(spark, root)), METRIC_ORDER)


def _pct_rows(spark: SparkSession, pct: dict) -> DataFrame:
    rows = [(m, p, pct[(m, p)]) for m in METRIC_ORDER for p in PERCENTILES.get(m, []) if (m, p) in pct]
    return spark.createDataFrame(rows, PCT_SCHEMA)


def metric_percentiles(spark: SparkSession, root: str) -> DataFrame:
    long_df = sp.metric_values(_store(spark, root), tuple(PERCENTILES))
    return _pct_rows(spark, ca.exact_percentiles(long_df, "value", PERCENTILES, group="metric"))


def metric_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    long_df = sp.metric_values(_store(spark, root), tuple(PERCENTILES))
    return _pct_rows(spark, ca.approx_percentiles(long_df, "value", PERCENTILES, group="metric", accuracy=accuracy))


def _revenue(spark: SparkSession, root: str) -> DataFrame:
    return sp.revenue_population(_store(spark, root))


def _units(spark: SparkSession, root: str) -> DataFrame:
    return sp.metric_population(_store(spark, root)).filter(F.col("units_net") > 0)


def _punctuality(spark: SparkSession, root: str) -> DataFrame:
    return sp.metric_population(_store(spark, root)).filter(F.col("punctuality") > 0)


def revenue_bands_strict(spark: SparkSession, root: str) -> DataFrame:
    return ca.percentile_bands(_revenue(spark, root), "revenue_net", (95, 90, 75, 50))


def revenue_bands_broad(spark: SparkSession, root: str) -> DataFrame:
    return ca.percentile_bands(_revenue(spark, root), "revenue_net", (90, 75, 50, 25, 10), floor_points=True)


def revenue_bands_kmeans(spark: SparkSession, root: str) -> DataFrame:
    cuts = ca.kmeans_cuts(_revenue(spark, root), "revenue_net")
    return spark.createDataFrame(list(zip([10, 8, 6, 4], cuts)), ca.BAND_SCHEMA)


def volume_bands(spark: SparkSession, root: str) -> DataFrame:
    return ca.percentile_bands(_units(spark, root), "units_net", (95, 90, 75, 25))


def punctuality_bands(spark: SparkSession, root: str) -> DataFrame:
    return ca.percentile_bands(_punctuality(spark, root), "punctuality", (90, 75, 50, 25), rounding="round")


def brand_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    pop = sp.metric_population(_store(spark, root)).filter(F.col("brand_count") > 0)
    return ca.frequency_table(pop, "brand_count", "brand_count").select(
        F.col("brand_count").cast("int"), F.col("customers").cast("long"), "share_pct"
    )


def _empty_hist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ca.HIST_SCHEMA)


def revenue_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    pop = _revenue(spark, root)
    rng = ca.value_range(pop, "revenue_net")
    if rng is None:
        return _empty_hist(spark)
    return ca.histogram(pop, "revenue_net", ca.histogram_edges(rng[0], rng[1], bins))


def volume_histogram(spark: SparkSession, root: str, bins: int = 30, cap_percentile: int = 99) -> DataFrame:
    """Net units capped at their 99th percentile (clipped, not dropped), in equal bins up to it."""
    pop = _units(spark, root)
    rng = ca.value_range(pop, "units_net")
    if rng is None:
        return _empty_hist(spark)
    cap = ca.exact_percentiles(pop, "units_net", {None: [cap_percentile]})[(None, cap_percentile)]
    capped = pop.select(F.least(F.col("units_net").cast("double"), F.lit(cap)).alias("v"))
    return ca.histogram(capped, "v", ca.histogram_edges(rng[0], min(cap, rng[1]) if rng[0] <= cap else rng[0], bins))


def punctuality_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Positive punctuality clipped into 0-100, in 20 bins of 5 points."""
    pop = _punctuality(spark, root)
    if ca.value_range(pop, "punctuality") is None:
        return _empty_hist(spark)
    clipped = pop.select(F.least(F.greatest(F.col("punctuality"), F.lit(0.0)), F.lit(100.0)).alias("v"))
    return ca.histogram(clipped, "v", [5.0 * i for i in range(21)])


REPORT_SCHEMA = StructType([StructField("scheme", StringType()), StructField("points", IntegerType()), StructField("cut", LongType())])


def revenue_calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Percentile cuts (P95, P90, P75, P50, truncated) and k-means cuts for revenue."""
    pop = _revenue(spark, root)
    strict = ca.percentile_bands(pop, "revenue_net", (95, 90, 75, 50)).collect()
    rows = [("percentile", int(r["points"]), int(r["cut"])) for r in strict]
    if rows:
        rows += [("kmeans", p, c) for p, c in zip([10, 8, 6, 4], ca.kmeans_cuts(pop, "revenue_net"))]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


SIMPLE_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("points", IntegerType()),
    StructField("bin", IntegerType()),
    StructField("lower", DoubleType()),
    StructField("upper", DoubleType()),
    StructField("count", LongType()),
])


def revenue_calibration_simple(spark: SparkSession, root: str) -> DataFrame:
    """Broad percentile cuts with the 2- and 0-point levels, plus a histogram of min(30, n div 2 + 1) bins."""
    pop = _revenue(spark, root)
    rng = ca.value_range(pop, "revenue_net")
    if rng is None:
        return spark.createDataFrame([], SIMPLE_SCHEMA)
    cuts = ca.percentile_bands(pop, "revenue_net", (90, 75, 50, 25, 10), floor_points=True)
    cut_rows = cuts.select(
        F.lit("cut").alias("kind"), "points", F.lit(None).cast("int").alias("bin"),
        F.col("cut").cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(None).cast("long").alias("count"),
    )
    bins = min(30, rng[2] // 2 + 1)
    hist = ca.histogram(pop, "revenue_net", ca.histogram_edges(rng[0], rng[1], bins)).select(
        F.lit("bin").alias("kind"), F.lit(None).cast("int").alias("points"), "bin", "lower", "upper", "count"
    )
    return cut_rows.unionByName(hist)


CAL_SCHEMA = StructType([StructField("metric", StringType()), StructField("points", IntegerType()), StructField("cut", LongType())])
BRAND_CUTS = (6, 4, 2, 1)
# Percentiles that suggest the cuts for 10, 8, 6 and 4 points, and how they become whole numbers.
CUT_PERCENTILES = {
    "revenue": ((95, 90, 75, 50), ca.truncate_cut),
    "units": ((95, 90, 75, 25), ca.truncate_cut),
    "punctuality": ((90, 75, 50, 25), ca.round_cut),
}


def metric_cuts(values: DataFrame) -> dict[str, tuple[int, ...]]:
    """Suggested cuts for 10, 8, 6 and 4 points of each metric found in a (metric, value) table.

    Brand counts have constant cuts. A metric without values has no entry.
    """
    probs = {m: list(ps) for m, (ps, _) in CUT_PERCENTILES.items()} | {"brands": [50]}
    pct = ca.exact_percentiles(values, "value", probs, group="metric")
    cuts = {m: tuple(whole(pct[m, p]) for p in ps) for m, (ps, whole) in CUT_PERCENTILES.items() if (m, ps[0]) in pct}
    return cuts | ({"brands": BRAND_CUTS} if ("brands", 50) in pct else {})


def cut_rows(spark: SparkSession, cuts: dict[str, tuple[int, ...]]) -> DataFrame:
    return spark.createDataFrame([(m, p, c) for m, cs in cuts.items() for p, c in zip((10, 8, 6, 4), cs)], CAL_SCHEMA)


def metric_calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Suggested cuts for units (P95, P90, P75, P25 truncated), punctuality (P90..P25 rounded) and brands (constants)."""
    return cut_rows(spark, metric_cuts(sp.metric_values(_store(spark, root), ("units", "brands", "punctuality"))))


def settings_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring cuts suggested by a folder of result files, for the next run.

    Each file holds one profile or a list of profiles. Every profile read
    counts, repeated customers included. Files that are not valid JSON are
    skipped and listed, by name, in the written table `unreadable_result_files`.
    """
    rows = write_table(rf.read_result_folder(spark, folder), "result_file_profiles")
    write_table(rows.filter(~F.col("readable")).select("file_name"), "unreadable_result_files")
    return cut_rows(spark, metric_cuts(rf.metric_values(rows.filter("readable"))))


# --- rescoring ----------------------------------------------------------------

# Scoring inputs that must be numbers when present, in the order they are checked.
SCORE_FIELDS = (
    ("revenue.net", "$.revenue.net"),
    ("payments.on_time_pct", "$.payments.on_time_pct"),
    ("payments.late_7_pct", "$.payments.late_7_pct"),
    ("units.net", "$.units.net"),
    ("brand_count", "$.brand_count"),
)


def _first_unusable() -> Column:
    out = None
    for name, path in SCORE_FIELDS:
        bad = sp.field_kind(path).isin("null", "string")
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def rescore_documents(store: DataFrame, config: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Score every valid stored document; unusable inputs give score 0, the lowest tier and an error."""
    docs = sp.valid_documents(store)

    def num(path: str, dtype: str, default) -> Column:
        return F.coalesce(sp.number_field(path, dtype), F.lit(default).cast(dtype))

    cyc = sp.number_field("$.cycles", "double")
    prepared = docs.select(
        "doc_id",
        F.col("body_code").alias("customer_code"),
        "source_file",
        "imported_at",
        num("$.revenue.net", "decimal(18,2)", 0).alias("revenue_net"),
        F.coalesce(F.when(cyc == F.floor(cyc), cyc.try_cast("int")), F.lit(0)).alias("cycles"),
        (num("$.payments.on_time_pct", "decimal(12,2)", 0) + num("$.payments.late_7_pct", "decimal(12,2)", 0)).alias("punctuality_pct"),
        num("$.units.net", "decimal(18,4)", 0).alias("units_net"),
        num("$.brand_count", "int", 0).alias("brand_count"),
        F.coalesce(F.size(sp.field("$.brands", "array<variant>")), F.lit(0)).alias("_brands_len"),
        _first_unusable().alias("error_field"),
    ).withColumn("brands", F.array_repeat(F.lit(""), F.col("_brands_len")))
    scored = score_profiles(prepared, config)
    bad = F.col("error_field").isNotNull()
    return scored.withColumns({
        "score": F.when(bad, F.lit(0.0)).otherwise(F.col("score")),
        "tier": F.when(bad, F.lit(config.tiers.bronze)).otherwise(F.col("tier")),
        "error": F.when(bad, F.concat(F.lit("unusable value in "), F.col("error_field"))),
    })


def stored_profile_rescore(spark: SparkSession, root: str) -> DataFrame:
    return rescore_documents(_store(spark, root)).select("doc_id", "customer_code", "score", "tier", "error")


def score_error_fallback(spark: SparkSession, root: str) -> DataFrame:
    r = rescore_documents(_store(spark, root))
    return r.filter(F.col("error_field").isNotNull()).select(
        "doc_id", "customer_code", F.col("error_field").alias("field"), "score", "tier"
    )


# --- store views ---------------------------------------------------------------


def latest_documents(store: DataFrame) -> DataFrame:
    """Per body code, the valid document with the latest import (ties: highest doc id), and how many there are."""
    docs = sp.valid_documents(store).filter(F.col("body_code").isNotNull())
    best = F.max(F.struct("imported_at", "doc_id", "source_file")).alias("_b")
    return docs.groupBy(F.col("body_code").alias("customer_code")).agg(best, F.count(F.lit(1)).alias("copies")).select(
        "customer_code",
        F.col("_b.doc_id").alias("doc_id"),
        F.col("_b.source_file").alias("source_file"),
        F.col("_b.imported_at").alias("imported_at"),
        "copies",
    )


def stored_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_documents(_store(spark, root))


def utc_literal(time: _dt.datetime) -> Column:
    """A point in time; one without a zone is in UTC, whatever the zone of the machine."""
    return F.lit(time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")


def stamp_lineage(store: DataFrame, imported_at: _dt.datetime) -> DataFrame:
    """Valid documents with a code, stamped with their source file and the import time."""
    docs = sp.valid_documents(store).filter(F.col("body_code").isNotNull())
    return docs.select(
        "doc_id",
        F.col("body_code").alias("customer_code"),
        F.col("source_file").alias("_source_file"),
        utc_literal(imported_at).alias("_imported_at"),
    )


DEFAULT_IMPORT_TIME = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def import_lineage(spark: SparkSession, root: str, imported_at: _dt.datetime = DEFAULT_IMPORT_TIME) -> DataFrame:
    return stamp_lineage(_store(spark, root), imported_at)


def glob_regex(pattern: str) -> str:
    """Case-sensitive regular expression of a file-name pattern with `*` and `?` wildcards."""
    return "^" + fnmatch.translate(pattern).removeprefix("(?s:").removesuffix(")\\Z") + "$"


def union_documents(store: DataFrame, pattern: str = "profiles_*.json") -> DataFrame:
    """Valid documents of every result file whose name matches the pattern; repeats stay."""
    docs = sp.valid_documents(store).filter(F.col("source_file").rlike(glob_regex(pattern)))
    return docs.select("doc_id", "source_file", F.col("body_code").alias("customer_code"))


def profiles_union(spark: SparkSession, root: str, pattern: str = "profiles_*.json") -> DataFrame:
    return union_documents(_store(spark, root), pattern)



# --- suggested bands against the current ones ---------------------------------


def suggested_scoring(spark: SparkSession, root: str, current: ScoringConfig = DEFAULT_SCORING) -> ScoringConfig:
    """`current` with the revenue, volume and punctuality bands suggested by the stored profiles.

    Revenue cuts are the strict percentile bands (P95, P90, P75, P50,
    truncated), volume cuts P95, P90, P75, P25 (truncated) and punctuality
    cuts P90, P75, P50, P25 (rounded), as in `revenue_bands_strict`,
    `volume_bands` and `punctuality_bands`. All twelve order statistics come
    from one sorted pass over the three populations. A metric whose
    population is empty keeps its current bands.
    """
    cuts = metric_cuts(sp.metric_values(_store(spark, root), tuple(CUT_PERCENTILES)))
    criteria = {"revenue": "revenue", "units": "volume", "punctuality": "punctuality"}
    bands = {criteria[m]: Bands.of(*c, floor_points=getattr(current, criteria[m]).floor_points) for m, c in cuts.items()}
    return dataclasses.replace(current, **bands)


def band_change_impact(spark: SparkSession, root: str, current: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Tier moves of today's profiles if the bands suggested by the stored profiles replaced `current`.

    The profiles are built from the ERP tables as in `jobs.customer_profile`;
    the suggestion comes from the published profile store. One row per
    (from_tier, to_tier) pair with customers and their share of all profiles.
    """
    from .jobs import customer_profile

    proposed = suggested_scoring(spark, root, current)
    return tier_transitions(customer_profile(spark, root), current, proposed)
