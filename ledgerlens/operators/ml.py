"""Machine-learning jobs: payment anomaly scores and document class prediction.

The isolation forest is fitted and applied on Spark: every payment is assigned to the
trees whose sample it falls in by a seeded hash (no driver-side sampling), each tree is
fitted in its own ``applyInPandas`` group from at most ``sample_size`` rows, the forest is
written as a table next to the other results (kept with its seed), and blocks of payments
are scored against groups of trees. The most isolated rows are marked with a
distributed global ranking, not a collect.

Document classes are predicted with a ``pyspark.ml`` pipeline (tokenizer, hashing term
frequencies, multinomial naive Bayes) trained on the documents the rules classify.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_blank
from ledgerlens.functions.isolation import FOREST_SCHEMA, PATH_UNIT, average_path, fit_group, sum_paths
from ledgerlens.operators.core import sequence_number

ANOMALY_FEATURES = ("payee_code", "account_code", "country_code", "bank_country_code", "amount_value")
CODE_RANGE = 2 ** 31


def category_code(c: str):
    """A stable integer code of a category value (hash-based label encoding)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(CODE_RANGE)).cast("double")


def eligible_payments(runs: DataFrame) -> DataFrame:
    """Executed payments with a bank account, one row per (company, doc_id)."""
    return (runs.filter(~F.coalesce(F.col("proposal"), F.lit(False)) & ~is_blank("bank_account"))
            .dropDuplicates(["company", "doc_id"]))


def payment_features(payments: DataFrame) -> DataFrame:
    return payments.select(
        "company", "doc_id", "partner_id", "amount",
        category_code("payee_name").alias("payee_code"), category_code("bank_account").alias("account_code"),
        category_code("country").alias("country_code"), category_code("bank_country").alias("bank_country_code"),
        F.col("amount").cast("double").alias("amount_value"))


def fit_isolation_forest(features: DataFrame, n: int, forest_path: str, trees: int = 500,
                         sample_size: int = 500_000, seed: int = 42) -> int:
    """Fit the forest and write its node table to ``forest_path``; returns the sample size.

    Row r belongs to tree t's sample when a seeded hash of (r, t) falls below
    ``sample_size / n``; each tree keeps at most ``sample_size`` of its rows (the lowest
    hashes), so a tree never sees more than that many points.
    """
    psi = max(1, min(n, sample_size))
    p = psi / max(n, 1)
    cols = list(ANOMALY_FEATURES)

    def u(t):
        return F.pmod(F.xxhash64(F.col("company"), F.col("doc_id"), t, F.lit(seed)), F.lit(1 << 30)) \
            / F.lit(float(1 << 30))

    member = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: u(t) < F.lit(p))
    sampled = (features.select(*cols, "company", "doc_id", F.explode(member).alias("tree"))
               .withColumn("u", u(F.col("tree"))).select("tree", "u", *cols))
    nodes = sampled.groupBy("tree").applyInPandas(fit_group(cols, psi, seed), FOREST_SCHEMA)
    nodes.write.mode("overwrite").parquet(forest_path)
    return psi


# What one scoring task holds: nodes of a group of trees, and payments of a block.
GROUP_NODES = 4_000_000
BLOCK_PAYMENTS = 200_000


def score_payments(features: DataFrame, forest_path: str, sample_size: int, n: int, share: float = 0.001,
                   group_nodes: int = GROUP_NODES) -> DataFrame:
    """Anomaly score in [0, 1] per payment; the ``round(share * n)`` highest are anomalies.

    The forest is scored in groups of trees of about ``group_nodes`` nodes: every block of
    payments meets every group once, and the path lengths are summed up per payment. No task
    holds the whole forest, and the scores don't depend on the size of the groups.
    """
    cols, key = list(ANOMALY_FEATURES), ["company", "doc_id"]
    forest = features.sparkSession.read.parquet(forest_path)
    trees, nodes = forest.agg(F.count_distinct("tree"), F.sum(F.size("feature"))).first()
    per_group = max(1, int(group_nodes * trees / max(nodes or 1, 1)))
    groups, blocks = -(-trees // per_group), max(1, -(-n // BLOCK_PAYMENTS))
    # Enough blocks to keep the cluster busy when there are few groups of trees.
    blocks = max(blocks, features.sparkSession.sparkContext.defaultParallelism // max(groups, 1))
    points = features.select(*key, *cols, F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))).alias("group"))
    parts = forest.select("*", F.floor(F.col("tree") / per_group).cast("int").alias("group"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    paths = (points.groupBy("block", "group").cogroup(parts.groupBy("block", "group"))
             .applyInArrow(sum_paths(key, cols), "company string, doc_id string, paths long")
             .groupBy(*key).agg(F.sum("paths").alias("paths")))
    norm = float(average_path(float(sample_size))) or 1.0
    mean = F.col("paths") * F.lit(PATH_UNIT / max(trees, 1))
    scored = features.select(*key, "partner_id", "amount").join(paths, key).withColumn(
        "score", F.pow(F.lit(2.0), -mean / F.lit(norm)))
    k = max(1, round(share * n))
    ranked = sequence_number(scored, [F.col("score").desc(), F.col("company"), F.col("doc_id")], "_rank")
    return ranked.select("company", "doc_id", "partner_id", "amount", "score", (F.col("_rank") <= k).alias("is_anomaly"))


# --------------------------------------------------------------------------- classes

def document_features(docs: DataFrame) -> DataFrame:
    """One text per document: type, transaction code and the two account descriptions."""
    def words(c: str, prefix: str):
        return F.concat_ws(" ", F.transform(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{Nd}]+"),
                                            lambda w: F.concat(F.lit(prefix), w)))

    return docs.withColumn("text", F.concat_ws(
        " ", F.concat(F.lit("dt_"), F.lower(F.trim(F.coalesce("doc_type", F.lit(""))))),
        F.concat(F.lit("tc_"), F.lower(F.trim(F.coalesce("tcode", F.lit(""))))),
        words("debit_text", "d_"), words("credit_text", "c_")))


def class_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        NaiveBayes(featuresCol="tf", labelCol="label_index", smoothing=smoothing, modelType="multinomial"),
    ])


def predict_classes(model, docs: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = model.transform(docs)
    out = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels).transform(out)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def held_out(col: str = "doc_id"):
    """Documents kept out of training to measure accuracy: doc_id ending in 0."""
    return F.col(col).endswith("0")

