"""Machine-learning jobs on an engagement folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import core, ledger, ml, subledger
from ledgerlens.operators.core import DOC_KEY
from ledgerlens.sources.tables import Extract


def payment_anomalies(spark: SparkSession, root: str, trees: int = 500, sample_size: int = 500_000,
                      seed: int = 42, share: float = 0.001) -> DataFrame:
    """Isolation-forest scores of executed payments; the most isolated 0.1% are anomalies.

    The fitted forest is written with the run's seed and sizes next to the results.
    """
    pays = ml.eligible_payments(Extract(spark, root).payment_runs)
    features = core.write_table(ml.payment_features(pays), core.output_path(spark, "payment_anomalies/features"))
    n = features.count()
    forest = core.output_path(spark, "payment_anomalies/forest")
    psi = ml.fit_isolation_forest(features, n, forest, trees, sample_size, seed)
    core.record_metrics(spark, "payment_anomalies", {"seed": seed, "trees": trees, "sample_size": psi,
                                                     "payments": n, "forest": forest})
    return ml.score_payments(features, forest, psi, n, share)


def predict_document_class(spark: SparkSession, root: str, train_all: bool = False) -> DataFrame:
    """Classes of payables documents the rules leave as 'other', learned from rule labels.

    Documents classified by rules 3-12 are labelled; those left to rule 13 are predicted.
    Labelled documents whose doc_id ends in 0 are held out of training, and the share of
    them predicted as their rule class is recorded.
    """
    x = Extract(spark, root)
    chart = ledger.chart_of_accounts(x.accounts, x.companies)
    texts = ledger.resolve_lookup(x.accounts).select("company", "account", "description")
    docs = (subledger.payable_documents(x.doc_lines, x.doc_headers, chart, x.payment_runs)
            .join(texts.select("company", F.col("account").alias("d_acc"), F.col("description").alias("debit_text")),
                  ["company", "d_acc"], "left")
            .join(texts.select("company", F.col("account").alias("c_acc"), F.col("description").alias("credit_text")),
                  ["company", "c_acc"], "left"))
    docs = core.write_table(ml.document_features(docs).withColumn("label", F.col("doc_class")),
                            core.output_path(spark, "predict_document_class/documents"))
    labelled = docs.filter(F.col("rule_id").between(3, 12))
    train = labelled if train_all else labelled.filter(~ml.held_out())
    model = ml.class_pipeline().fit(train)
    test = ml.predict_classes(model, labelled.filter(ml.held_out()))
    acc = test.agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(F.col("predicted_class") == F.col("doc_class"), 1)).alias("hits")).first()
    core.record_metrics(spark, "predict_document_class",
                        {"held_out": acc["n"], "correct": acc["hits"],
                         "accuracy": (acc["hits"] / acc["n"]) if acc["n"] else None})
    pred = ml.predict_classes(model, docs.filter(F.col("rule_id") == 13))
    return pred.select(*DOC_KEY, "predicted_class", "confidence")
