"""Properties of the anomaly scores and the document class model on the sf0.01 tables."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.functions import isolation
from ledgerlens.operators import core, ml
from ledgerlens.plans import ml as ml_jobs
from ledgerlens.sources.tables import Extract


def test_every_eligible_payment_scored_once_and_top_scores_flagged(spark, sf01):
    out = ml_jobs.payment_anomalies(spark, sf01, trees=50).cache()
    eligible = ml.eligible_payments(Extract(spark, sf01).payment_runs)
    n = eligible.count()
    assert out.count() == n == out.select("company", "doc_id").distinct().count()
    k = max(1, round(0.001 * n))
    flagged = out.filter("is_anomaly")
    assert flagged.count() == k
    lowest_flagged = flagged.agg(F.min("score")).first()[0]
    highest_other = out.filter(~F.col("is_anomaly")).agg(F.max("score")).first()[0]
    assert lowest_flagged >= highest_other
    assert out.agg(F.min("score"), F.max("score")).first() >= (0.0,) and out.agg(F.max("score")).first()[0] <= 1.0


def test_same_seed_same_scores(spark, sf01):
    a = {(r.company, r.doc_id): r.score for r in ml_jobs.payment_anomalies(spark, sf01, trees=20, seed=7).collect()}
    b = {(r.company, r.doc_id): r.score for r in ml_jobs.payment_anomalies(spark, sf01, trees=20, seed=7).collect()}
    assert a == b


def test_scores_do_not_depend_on_the_groups_of_trees(spark, sf01, tmp_path):
    features = ml.payment_features(ml.eligible_payments(Extract(spark, sf01).payment_runs)).limit(300).cache()
    n = features.count()
    size = ml.fit_isolation_forest(features, n, str(tmp_path / "forest"), trees=12, seed=3)
    scores = [{(r.company, r.doc_id): r.score for r in ml.score_payments(
        features, str(tmp_path / "forest"), size, n, group_nodes=nodes).collect()} for nodes in (1, 3000, 10**9)]
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == n


def test_scoring_holds_one_tree_at_a_time():
    rng, cols = np.random.default_rng(1), ["a", "b"]
    points = pd.DataFrame({"id": range(4000), "a": rng.random(4000), "b": rng.random(4000)})
    fit = isolation.fit_group(cols, len(points), seed=5)
    runs = pd.concat([fit(points.assign(tree=t, u=points["a"])) for t in range(40)])
    nodes, table = pa.Table.from_pandas(runs.sample(frac=1, random_state=2), preserve_index=False), pa.Table.from_pandas(points)
    tracemalloc.start()
    paths = isolation.sum_paths(["id"], cols)(table, nodes)["paths"].to_numpy()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < nodes.nbytes / 4
    x, depth = points[cols].to_numpy(), int(np.ceil(np.log2(len(points))))
    trees = [isolation.fit_tree(x, np.random.default_rng([5, t]), depth) for t in range(40)]
    assert (paths == sum(np.rint(isolation.path_lengths(x, t) / isolation.PATH_UNIT).astype("int64") for t in trees)).all()


def test_document_class_held_out_accuracy(spark, sf01):
    out = ml_jobs.predict_document_class(spark, sf01)
    assert set(r.predicted_class for r in out.collect()) <= {"invoice", "invoice_cancellation", "payment",
                                                             "payment_cancellation", "other"}
    path = core.output_path(spark, "_metrics/predict_document_class")
    metrics = json.loads(spark.read.text(path).first()["value"])
    assert metrics["held_out"] > 0 and metrics["accuracy"] >= 0.9
