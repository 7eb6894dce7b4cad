"""A learned model of normal transactions, scored on every transaction.

K-means over scaled features of each fact row (log USD amount, refund flag, fee
rate, source, weekday, company status and age) learns typical transaction
shapes; a row's anomaly score is its distance to the nearest centre divided by
the median distance of that centre's rows.  Training runs on Spark ML, so the
data stays distributed; the per-cluster medians come from fixed-size sketches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.dates import from_date_key
from paylake.operators.dedup import latest
from paylake.operators.keys import partitions_for
from paylake.plans import money_in as M
from paylake.session import freeze
from paylake.sources.tables import read_table

FEATURES = ["log_amount", "is_refund", "fee_rate", "is_card", "weekday", "company_active", "company_age_days"]


def features(fact: DataFrame, companies: DataFrame) -> DataFrame:
    comp = latest(companies, "CompanyID", [F.col("UpdateDate").desc()]).select(
        "CompanyID", (F.col("Status") == "ACTIVE").cast("double").alias("company_active"),
        F.to_date("OnboardedAt").alias("_onboarded"))
    day = from_date_key("TransactionDate_SK")
    usd = F.coalesce(F.col("Amount_USD"), F.col("Amount")).cast("double")
    rows = fact.join(comp, "CompanyID", "left")
    return rows.select(
        "TransactionID", "CompanyID", "Amount_USD",
        F.log1p(F.abs(usd)).alias("log_amount"), (usd < 0).cast("double").alias("is_refund"),
        F.coalesce(F.col("In_Fee").cast("double") / F.when(usd != 0, F.abs(usd)), F.lit(0.0)).alias("fee_rate"),
        (F.col("Transaction_Source") == "CARD").cast("double").alias("is_card"),
        F.weekday(day).cast("double").alias("weekday"),
        F.coalesce("company_active", F.lit(0.0)).alias("company_active"),
        F.coalesce(F.datediff(day, "_onboarded").cast("double"), F.lit(0.0)).alias("company_age_days"))


def fit_and_score(rows: DataFrame, k: int = 8, seed: int = 7, threshold: float = 3.0, at_most: int = 0) -> DataFrame:
    """Cluster, distance, score and verdict of every row; there are ``at_most`` so many, and each task gets a bounded share."""
    # A fixed layout (hash of the ID, sorted within each partition) makes the seeded
    # k-means initialisation, which samples per partition, repeatable run to run.
    # Frozen once: fitting, scoring and the per-cluster medians all read it.
    parts = partitions_for(rows.sparkSession, at_most)
    rows = freeze(rows.fillna(0.0, subset=FEATURES).repartition(parts, "TransactionID")
                  .sortWithinPartitions("TransactionID"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(rows)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(rows)
    centre = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]),
                          F.col("cluster") + 1)
    vec = F.col("_arr")
    dist = F.sqrt(F.aggregate(F.zip_with(vec, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    from pyspark.ml.functions import vector_to_array
    scored = scored.withColumn("_arr", vector_to_array("_features")).withColumn("distance", dist)
    med = scored.groupBy("cluster").agg(F.percentile_approx("distance", 0.5, 10000).alias("_med"))
    out = scored.join(med, "cluster").withColumn(
        "score", F.when(F.col("_med") > 0, F.col("distance") / F.col("_med")))
    return out.select("TransactionID", "CompanyID", "Amount_USD", "cluster", "distance", "score",
                      F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)).alias("is_anomaly"))


def transaction_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    src = M.read_sources(spark, root)
    rows = features(M.accepted_rows(src), read_table(spark, root, "companies"))
    return fit_and_score(rows, at_most=src.card.count() + src.account.count())
