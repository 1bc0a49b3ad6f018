"""K-means clustering of stores by product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import non_negative, all_not_null
from shelfcast.operators.frames import lookup, lookup_aggregate
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint

MIN_TASKS = 4
MIXES_PER_TASK = 100_000

# Every k-means iteration lowers the cost, so training always converges, but Spark requires a maxIter value.
_UNLIMITED_ITERATIONS = 2**31 - 1


def store_mixes(daily_df: DataFrame) -> DataFrame:
    """Return each store's ``total_units`` and ``mix``, an array of ``product`` index and ``share`` of units sold.

    Sales are aggregated per store-SKU pair first, so the array size is bounded by the assortment, not the row count.
    """
    sales_df = (
        daily_df.filter(all_not_null(*PAIR_KEY) & (F.col("units") > 0))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("units").alias("units"))
    )
    sales_df = checkpoint(sales_df, "pair-units")
    sku_index_df = with_running_totals(
        sales_df.select("sku_id").distinct(), [F.asc("sku_id")], {"number": F.lit(1)}
    )
    item_struct = F.struct((F.col("number") - 1).cast("int").alias("product"), "units")
    by_store = lookup_aggregate(sales_df, sku_index_df, "sku_id").groupBy("store_id")
    store_items_df = by_store.agg(
        F.sum("units").alias("total_units"),
        F.sort_array(F.collect_list(item_struct)).alias("items"),
    )

    def compute_share(item: Column) -> Column:
        return F.struct(
            item["product"].alias("product"),
            (item["units"] / F.col("total_units")).alias("share"),
        )

    return store_items_df.select(
        "store_id", "total_units", F.transform("items", compute_share).alias("mix")
    )


def _sparse_vector(size: int) -> Column:
    # Spark has no built-in function to create a sparse vector, but it can parse one from JSON without leaving the JVM.
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("mix.product").alias("indices"),
        F.col("mix.share").alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _assign_clusters(
    stores_df: DataFrame, n_clusters: int, n_init: int, max_attempts: int, seed: int
) -> DataFrame:
    mixes_df = stores_df.groupBy("mix").agg(F.count("*").alias("stores"))
    n_mixes, max_product_index = mixes_df.agg(
        F.count("*"), F.max(F.array_max("mix.product"))
    ).first()
    n_clusters = min(n_clusters, n_mixes)
    if n_clusters < 2:
        return stores_df.withColumn("cluster_id", F.lit(0))
    features = _sparse_vector(max_product_index + 1)
    # Initial centroids are sampled per partition, so deterministic partitioning and ordering make them reproducible.
    partitioned_df = mixes_df.repartition(
        max(MIN_TASKS, n_mixes // MIXES_PER_TASK), "mix"
    ).sortWithinPartitions("mix")
    training_df = partitioned_df.withColumn("features", features)
    estimator = KMeans(
        k=n_clusters,
        weightCol="stores",
        predictionCol="cluster_id",
        initSteps=n_clusters,
        tol=1e-7,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    valid_models, degenerate_models = [], []
    while (
        len(valid_models) < n_init
        and (attempt := len(valid_models) + len(degenerate_models)) < max_attempts
    ):
        model = estimator.setSeed(seed + attempt).fit(training_df)
        (valid_models if all(model.summary.clusterSizes) else degenerate_models).append(
            model
        )
    # Round costs before comparing them, since the last digits depend on floating-point summation order.
    best_model = min(
        valid_models or degenerate_models,
        key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
    )
    return best_model.transform(stores_df.withColumn("features", features)).drop(
        "features"
    )


def store_clusters(
    daily_df: DataFrame,
    n_clusters: int = 5,
    n_init: int = 3,
    max_attempts: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each store to one of ``n_clusters`` k-means clusters, with its squared distance to the centroid.

    The lowest-cost of ``n_init`` runs is used. A run with an empty cluster is retried, up to ``max_attempts``
    runs in total. Fewer clusters are returned only if every run has an empty cluster, or if there are fewer
    distinct mixes than ``n_clusters``.
    """
    assigned_df = _assign_clusters(
        checkpoint(store_mixes(daily_df), "store-mixes"),
        n_clusters,
        n_init,
        max_attempts,
        seed,
    )
    assigned_df = checkpoint(assigned_df, "store-clusters")
    shares_df = assigned_df.select(
        "store_id", "total_units", "cluster_id", F.inline("mix")
    )
    share_sums_df = shares_df.groupBy("cluster_id", "product").agg(
        F.sum("share").alias("share")
    )
    centroids_df = lookup(
        share_sums_df, assigned_df.groupBy("cluster_id").count(), "cluster_id"
    ).select("cluster_id", "product", (F.col("share") / F.col("count")).alias("centre"))
    centroids_df = checkpoint(centroids_df, "cluster-centres")
    # Start from the centroid's squared norm (its distance to an empty mix), then correct for the products the store sold.
    squared_norms_df = centroids_df.groupBy("cluster_id").agg(
        F.sum(F.pow("centre", 2)).alias("empty_distance")
    )
    correction = F.sum(F.col("share") * (F.col("share") - 2 * F.col("centre")))
    by_store = lookup(shares_df, centroids_df, "cluster_id", "product").groupBy(
        "store_id", "total_units", "cluster_id"
    )
    stores_df = lookup(
        by_store.agg(correction.alias("correction")), squared_norms_df, "cluster_id"
    )
    squared_distance = non_negative(F.col("empty_distance") + F.col("correction"))
    return stores_df.select(
        "store_id",
        "total_units",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )
