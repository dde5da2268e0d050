"""The playing-style job: profiles -> standardise -> choose k -> k-means -> PCA -> names.

Writes the team cluster table and a metadata record (k, features, names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import clustering as cl
from touchline.operators.models import save_json
from touchline.sources.layers import read_table, table_exists, write_table

K_RANGE = range(2, 9)
STARTS = 10
SEED = 42


def select_cluster_count(standardized: DataFrame, features=cl.PROFILE_FEATURES,
                         ks=K_RANGE, starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """Inertia and silhouette for each k; the best silhouette (smallest k on ties) is chosen.

    A k above the number of different profiles has no k clusters and is left out.
    """
    spark = standardized.sparkSession
    different = standardized.select(*features).distinct().count()
    vectors = cl.assemble(standardized, features).cache()
    rows = []
    try:
        for k in (k for k in ks if k <= different):
            model, cost = cl.best_kmeans(vectors, k, starts, seed)
            assigned = model.transform(vectors).select(
                "team", *features, F.col("raw_cluster").cast("bigint").alias("cluster"))
            sil = cl.silhouette(assigned, features).first()["silhouette"]
            rows.append((k, float(cost), None if sil is None else float(sil)))
    finally:
        vectors.unpersist()
    best = max((r for r in rows if r[2] is not None), key=lambda r: (r[2], -r[0]), default=None)
    out = [(k, cost, sil, best is not None and k == best[0]) for k, cost, sil in rows]
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("inertia", T.DoubleType()),
                           T.StructField("silhouette", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(out, schema)


def style_clusters(profile: DataFrame, out_path: str | None = None,
                   starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """Cluster teams by style; write the team cluster table and its metadata."""
    spark = profile.sparkSession
    profile = profile.cache()
    try:
        all_z = cl.standardize(profile, cl.PROFILE_FEATURES)
        choice = select_cluster_count(all_z, starts=starts, seed=seed)
        k = int(choice.filter("chosen").first()["k"])
        style_z = cl.standardize(profile, cl.STYLE_FEATURES).cache()
        vectors = cl.assemble(style_z, cl.STYLE_FEATURES)
        model, _ = cl.best_kmeans(vectors, k, starts, seed)
        assigned = cl.renumber_clusters(model.transform(vectors).select("team", "raw_cluster"))
        named = cl.name_clusters(profile, assigned, cl.STYLE_FEATURES)
        projected, _ = cl.pca_projection(style_z, cl.STYLE_FEATURES)
        table = (named.join(projected.select("team", "pc1", "pc2"), "team", "inner")
                 .join(profile.select("team", "points_pct", "goals_for", "goals_against",
                                      "avg_passes", "avg_pass_accuracy", "avg_shots"),
                       "team", "inner")
                 .select("team", "cluster", "cluster_name", "pc1", "pc2", "points_pct",
                         "goals_for", "goals_against", "avg_passes", "avg_pass_accuracy",
                         "avg_shots"))
        if out_path is None:
            return table
        written = write_table(table, f"{out_path}/team_clusters")
        names = {int(r["cluster"]): r["cluster_name"]
                 for r in written.select("cluster", "cluster_name").distinct().collect()}
        save_json(f"{out_path}/metadata", {"k": k, "features": cl.STYLE_FEATURES,
                                           "cluster_names": {str(c): n for c, n in sorted(names.items())}})
        return written
    finally:
        profile.unpersist()


def read_clusters(spark: SparkSession, out_path: str) -> DataFrame | None:
    """The team cluster table that ``style_clusters`` wrote last, or None before its first run."""
    path = f"{out_path}/team_clusters"
    return read_table(spark, path) if table_exists(spark, path) else None
