"""K-means jobs: reproducible starts, single steps, fitted runs and the choice of k.

Points are cleaned once (complete vectors, one row per id), persisted for
the run and released at the end.  Every Lloyd step is one pass that returns
only per-cluster sums, so the k x d centroids are the only state carried
between steps; runs for several k share each pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.operators import features, kmeans, quality
from vectorframe.plans import climate, delivery, digits
from vectorframe.session import job_path
from vectorframe.sources import tables

SEED = 42
STEPS = 10
MIXTURE_K = 3
K_RANGE = range(1, 9)
STATION_REGIONS = 8
DIGIT_CLUSTERS = 10


def seed_order(seed: int, key: Column) -> Column:
    """md5 hex of '<seed>:<key>' (the start order of reproducible initialisation)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def mixture_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable points: non-null features of exactly 2 finite-or-infinite, non-NaN values, one row per id."""
    pts = tables.mixture_points(spark, sf_dir)
    ok = (F.size("features") == 2) & ~F.exists("features", lambda v: v.isNull() | F.isnan(v))
    return pts.where(F.coalesce(ok, F.lit(False))).dropDuplicates(["id"]).select("id", "features")


def _mixture_order() -> list[Column]:
    return [seed_order(SEED, F.col("id")).asc(), F.col("id").asc()]


def _start(points: DataFrame, k: int) -> np.ndarray:
    return kmeans.seeded_start(points, k, _mixture_order(), dim=2)


def kmeans_init(spark: SparkSession, sf_dir: str, k: int = MIXTURE_K) -> DataFrame:
    """The k starting centroids: the first k usable points in seeded md5 order."""
    pts = mixture_points(spark, sf_dir)
    first = pts.orderBy(*_mixture_order()).limit(k)
    ranked = first.withColumn("cluster", F.row_number().over(Window.orderBy(*_mixture_order())) - 1)
    return ranked.select(F.col("cluster").cast("int"), "id", F.col("features")[0].alias("x"), F.col("features")[1].alias("y"))


_POINTS_SQL = """pts AS (
  SELECT id, any_value(features) AS f FROM mixture_points
  WHERE len(features) = 2 AND NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))
  GROUP BY id),
start AS (
  SELECT (row_number() OVER (ORDER BY md5('42:' || id::VARCHAR), id) - 1)::INTEGER AS cluster, id, f[1] AS x, f[2] AS y
  FROM pts ORDER BY md5('42:' || id::VARCHAR), id LIMIT 3),
dist AS (
  SELECT p.id, p.f[1] AS px, p.f[2] AS py, s.cluster, (p.f[1] - s.x) * (p.f[1] - s.x) + (p.f[2] - s.y) * (p.f[2] - s.y) AS d2
  FROM pts p, start s),
assigned AS (
  SELECT id, any_value(px) AS px, any_value(py) AS py, arg_min(cluster, (d2, cluster)) AS cluster, min(d2) AS d2
  FROM dist GROUP BY id)"""

KMEANS_INIT_SQL = f"""WITH {_POINTS_SQL}
SELECT cluster, id, x, y FROM start"""

KMEANS_ASSIGN_SQL = f"""WITH {_POINTS_SQL}
SELECT id, cluster, sqrt(d2) AS distance FROM assigned"""

KMEANS_UPDATE_SQL = f"""WITH {_POINTS_SQL},
moved AS (SELECT cluster, count(*) AS n, avg(px) AS mx, avg(py) AS my FROM assigned GROUP BY 1)
SELECT s.cluster, coalesce(m.n, 0)::BIGINT AS n_points, coalesce(m.mx, s.x) AS x, coalesce(m.my, s.y) AS y
FROM start s LEFT JOIN moved m USING (cluster)"""

KMEANS_ERROR_SQL = f"""WITH {_POINTS_SQL}
SELECT count(*)::BIGINT AS n_points, sqrt(sum(d2) / (2 * count(*))) AS rms_error,
       sqrt(sum(d2) / (2 * count(*))) * sqrt(2) AS rms_distance FROM assigned"""


def kmeans_assign(spark: SparkSession, sf_dir: str, k: int = MIXTURE_K) -> DataFrame:
    """Every usable point with its nearest starting centroid (lowest index on ties) and the distance to it."""
    pts = mixture_points(spark, sf_dir)
    start = _start(pts, k)
    return kmeans.assign_points(pts, start, 2).select("id", "cluster", "distance")


def _steps_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


UPDATE_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("n_points", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)


def kmeans_update(spark: SparkSession, sf_dir: str, k: int = MIXTURE_K) -> DataFrame:
    """One Lloyd step from the seeded start: points per cluster and the moved centroids (empty ones stay)."""
    pts = mixture_points(spark, sf_dir)
    start = _start(pts, k)
    step = kmeans.lloyd(pts, [start], 2, 1, persist=False).steps[0][0]
    rows = [(c, int(step.n_points[c]), float(step.centroids[c, 0]), float(step.centroids[c, 1])) for c in range(len(start))]
    return _steps_frame(spark, rows, UPDATE_SCHEMA)


def kmeans_error(spark: SparkSession, sf_dir: str, k: int = MIXTURE_K) -> DataFrame:
    """Root mean squared residual per coordinate against the nearest starting centroid, and per point."""
    pts = mixture_points(spark, sf_dir)
    start = _start(pts, k)
    a = kmeans.assign_points(pts, start, 2)
    agg = a.agg(F.count(F.lit(1)).alias("n_points"), F.sum(F.col("distance") * F.col("distance")).alias("_sse"))
    rms = F.sqrt(F.col("_sse") / (F.lit(2.0) * F.col("n_points")))
    return agg.select("n_points", rms.alias("rms_error"), (rms * F.sqrt(F.lit(2.0))).alias("rms_distance"))


FIT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("rms_error", T.DoubleType()),
    ]
)


def kmeans_fit(spark: SparkSession, sf_dir: str, k: int = MIXTURE_K, steps: int = STEPS) -> DataFrame:
    """Ten Lloyd steps from the seeded start: per step and cluster, size, moved centroid and the step's error."""
    pts = mixture_points(spark, sf_dir)
    start = _start(pts, k)
    run = kmeans.lloyd(pts, [start], 2, steps)
    rows = []
    for s_index, per_model in enumerate(run.steps, start=1):
        st = per_model[0]
        n = int(st.n_points.sum())
        err = kmeans.rms_error(st.sse, n, 2)
        for c in range(len(start)):
            rows.append((s_index, c, int(st.n_points[c]), float(st.centroids[c, 0]), float(st.centroids[c, 1]), err))
    return _steps_frame(spark, rows, FIT_SCHEMA)


COST_SCHEMA = T.StructType(
    [T.StructField("k", T.IntegerType()), T.StructField("final_rms_error", T.DoubleType()), T.StructField("n_points", T.LongType())]
)


def kmeans_cost_by_k(spark: SparkSession, sf_dir: str, ks: range = K_RANGE, steps: int = STEPS) -> DataFrame:
    """Error of the final centroids after ten steps, for each k; all k share every pass over the points."""
    pts = mixture_points(spark, sf_dir)
    # Starts for smaller k are prefixes of the largest one, so one top-k job serves them all.
    widest = _start(pts, max(ks))
    starts = [widest[:k] for k in ks]
    # One pass more than the steps: its assignment measures the error of the final centroids.
    run = kmeans.lloyd(pts, starts, 2, steps + 1)
    last = run.steps[-1]
    rows = []
    for k, st in zip(ks, last):
        n = int(st.n_points.sum())
        rows.append((k, kmeans.rms_error(st.sse, n, 2), n))
    return _steps_frame(spark, rows, COST_SCHEMA)


REGION_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("n_points", T.LongType())]
)


def station_position_clusters(spark: SparkSession, sf_dir: str, k: int = STATION_REGIONS, steps: int = STEPS) -> DataFrame:
    """Eight regions of station positions (x = longitude, y = latitude) after ten Lloyd steps."""
    w = tables.weather(spark, sf_dir)
    pts = (
        w.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .select("Station", "longitude", "latitude")
        .distinct()
        .select("Station", F.array("longitude", "latitude").alias("features"))
    )
    order = [seed_order(SEED, F.col("Station")).asc(), F.col("features")[0].asc(), F.col("features")[1].asc()]
    start = kmeans.seeded_start(pts, k, order, dim=2)
    run = kmeans.lloyd(pts, [start], 2, steps)
    st = run.steps[-1][0]
    rows = [(c, float(st.centroids[c, 0]), float(st.centroids[c, 1]), int(st.n_points[c])) for c in range(len(start))]
    return _steps_frame(spark, rows, REGION_SCHEMA)


PURITY_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("labelled", T.LongType()),
        T.StructField("majority_label", T.IntegerType()),
        T.StructField("purity", T.DoubleType()),
    ]
)


def digit_kmeans_purity(spark: SparkSession, sf_dir: str, k: int = DIGIT_CLUSTERS, steps: int = STEPS) -> DataFrame:
    """Ten clusters of the imputed digit images; per cluster, size and how dominant its most frequent label is.

    Sizes and label counts are those of the tenth step's assignment, that is
    against the centroids after nine moves.
    """
    images = tables.digit_images(spark, sf_dir)
    stats = features.position_means(digits.usable(images), "features", digits.PIXELS)
    pts = digits.usable(images).select("id", "label", features.impute("features", stats.mean).alias("features"))
    start = kmeans.seeded_start(pts, k, [seed_order(SEED, F.col("id")).asc(), F.col("id").asc()], dim=digits.PIXELS)
    pts = pts.persist()
    try:
        run = kmeans.lloyd(pts, [start], digits.PIXELS, steps - 1, persist=False)
        centroids = run.steps[-1][0].centroids if run.steps else start
        assigned = kmeans.assign_points(pts, centroids, digits.PIXELS)
        counts = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c")).collect()
    finally:
        pts.unpersist()
    rows = []
    for c in range(len(start)):
        mine = [r for r in counts if r["cluster"] == c]
        n = sum(r["c"] for r in mine)
        lab = [r for r in mine if r["label"] is not None]
        labelled = sum(r["c"] for r in lab)
        if lab:
            best = max(lab, key=lambda r: (r["c"], -r["label"]))
            rows.append((c, n, labelled, int(best["label"]), best["c"] / labelled))
        else:
            rows.append((c, n, labelled, None, None))
    return _steps_frame(spark, rows, PURITY_SCHEMA)


ZONE_CODES = ("PRCP", "TMAX", "TMIN")
ZONE_STARTS = 10
MOST_STEPS = 200


def station_climate_zones(spark: SparkSession, sf_dir: str, k: int = 8, target: str | None = None) -> DataFrame:
    """Stations in at most eight zones of like yearly course: (Station, zone, distance to the zone's centre).

    A station is described by its monthly normals of three codes, each
    standardised over all stations that have all of them.  Several starts share
    each pass; the best is then moved until no station changes its zone.  Below
    ``target`` lie the tables ``stations``, which is returned, and ``centres``,
    each zone's centre in the normals' own units.
    """
    target = target or job_path(spark, "climate_zones", sf_dir)
    rows = delivery.valid_weather(spark, sf_dir).where(F.col("Measurement").isin(list(ZONE_CODES)))
    normals = climate.station_normals(quality.latest_versions(rows))
    names = [f"{code}_{month:02}" for code in ZONE_CODES for month in range(1, 13)]
    name = F.format_string("%s_%02d", "Measurement", "month")
    wide = normals.withColumn("name", name).groupBy("Station").pivot("name", names).agg(F.first("normal"))
    dim = len(names)
    whole = points = wide.dropna(subset=names).select("Station", F.array(*names).alias("features")).persist()
    try:
        mean = features.position_means(whole, "features", dim).mean
        std = features.population_std(whole, "features", mean)
        points = whole.select("Station", features.standardize("features", mean, std).alias("features")).persist()
        drawn, weights = kmeans.spread_draws(points, k, dim, "Station")
        centroids = drawn
        if len(drawn) > k:
            starts = [kmeans.reduce_weighted(drawn, weights, k, np.random.default_rng(seed), tries=1) for seed in range(ZONE_STARTS)]
            run = kmeans.lloyd(points, starts, dim, STEPS, persist=False)
            centroids = min(run.steps[-1], key=lambda step: step.sse).centroids
            for _ in range(MOST_STEPS):
                moved = kmeans.lloyd_step(points, [centroids], dim)[0].centroids
                if np.allclose(moved, centroids, rtol=1e-12, atol=1e-12):
                    break
                centroids = moved
        centres = [(zone, *(centre * (std + features.STD_EPSILON) + mean).tolist()) for zone, centre in enumerate(centroids)]
        units = ", ".join(f"{name} double" for name in names)
        spark.createDataFrame(centres, f"zone int, {units}").coalesce(1).write.mode("overwrite").parquet(f"{target}/centres")
        zones = kmeans.assign_points(points, centroids, dim).select("Station", F.col("cluster").alias("zone"), "distance")
        zones.write.mode("overwrite").parquet(f"{target}/stations")
    finally:
        points.unpersist()
        whole.unpersist()
    return spark.read.parquet(f"{target}/stations")
