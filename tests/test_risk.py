"""The blocking-risk model: point-in-time features and held-out accuracy on made-up histories."""

import datetime as dt
import random

from audienceflow.operators import risk
from audienceflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1)


def test_features_only_see_the_past(spark):
    users = spark.createDataFrame([(1, 10, None, "A", "uk", None, True, False, T0, T0, None, "ad")],
                                  SCHEMAS["users"])
    updates = spark.createDataFrame(
        [(e, T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=d), 10, 10, None, "A", "uk", k, e,
          None, None, None, "x" if k == "callback" else None)
         for e, d, k in [(1, 1, "message"), (2, 40, "callback"), (3, 50, "message"),
                         (4, 60, "message")]], SCHEMAS["updates"])
    results = spark.createDataFrame(
        [(100, T0 + dt.timedelta(days=45), 1, 1, 10, "failed", "forbidden")],
        SCHEMAS["send_results"])
    unsubs = spark.createDataFrame([(7, 1, "blocked", T0 + dt.timedelta(days=45))],
                                   SCHEMAS["unsubscriptions"])
    probes = spark.createDataFrame([(1, 10, T0 + dt.timedelta(days=60))],
                                   "probe_id long, tg_id long, ts timestamp")
    row = risk._probe_features(probes, updates, results, users, unsubs).first()
    # The update at the probe's own instant (day 60) does not count.
    assert (row.updates_before, row.updates_30d, row.callbacks_before) == (3.0, 2.0, 1.0)
    assert (row.results_before, row.failed_before, row.forbidden_before, row.blocks_before) == \
        (1.0, 1.0, 1.0, 1.0)
    assert row.days_since_update == 10.0 and row.account_days == 60.0 and row.has_source == 1.0


def test_last_update_is_found_in_the_scan_that_counts(spark, monkeypatch):
    none = [spark.createDataFrame([], SCHEMAS[name])
            for name in ("updates", "send_results", "users", "unsubscriptions")]
    probes = spark.createDataFrame([(1, 10, T0)], "probe_id long, tg_id long, ts timestamp")
    made, sums = [], risk.running_sums
    monkeypatch.setattr(risk, "running_sums", lambda *a, **k: made.append(sums(*a, **k)) or made[0])
    assert risk._probe_features(probes, *none).first().days_since_update == 365.0
    assert "_last_update" in made[0].columns


def test_model_learns_a_planted_signal(spark):
    # Made-up histories: users who blocked the bot before are the ones who block again.
    rnd = random.Random(3)
    n_users, campaigns = 400, 4
    users, unsubs, deliveries, results, broadcasts = [], [], [], [], []
    for c in range(1, campaigns + 1):
        broadcasts.append((c, "t", "b", None, "{}", "done", None, T0, T0 + dt.timedelta(days=10 * c),
                           None))
    for u in range(1, n_users + 1):
        users.append((u, 1000 + u, None, "U", "uk", None, True, False, T0, T0, None, None))
        blocker = rnd.random() < 0.3
        if blocker:
            unsubs.append((u, u, "blocked", T0 + dt.timedelta(days=1)))
        for c in range(1, campaigns + 1):
            deliveries.append((c * 10_000 + u, c, u, "sent", 1, None, None))
            bad = rnd.random() < (0.7 if blocker else 0.05)
            results.append((c * 10_000 + u, T0 + dt.timedelta(days=10 * c, hours=1), c * 10_000 + u,
                            c, 1000 + u, "failed" if bad else "sent", "forbidden" if bad else None))
    df = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in [
        ("users", users), ("unsubscriptions", unsubs), ("deliveries", deliveries),
        ("send_results", results), ("broadcasts", broadcasts)]}
    updates = spark.createDataFrame([], SCHEMAS["updates"])
    examples = risk.training_examples(df["deliveries"], df["broadcasts"], df["users"], updates,
                                      df["send_results"], df["unsubscriptions"])
    model = risk.fit_risk_model(examples, holdout_campaigns=1)
    assert model.holdout_auc > 0.8
    scored = risk.score_reachable_users(model, df["users"], updates, df["send_results"],
                                        df["unsubscriptions"], "2025-06-01 00:00:00")
    assert scored.count() == n_users
    assert scored.where("risk < 0 OR risk > 1").count() == 0


def test_every_campaign_counts_for_the_scoring_model(spark):
    # Made-up examples: only the newest campaign shows that an earlier block matters.
    rows = [(c, T0 + dt.timedelta(days=c), float(k % 2) if c == 2 else float(k % 4 < 2), *[float(k % 2)] * len(risk.FEATURES))
            for c in (1, 2) for k in range(200)]
    examples = spark.createDataFrame(rows, ["broadcast_id", "started_at", "label", *risk.FEATURES])
    weights = [risk.fit_risk_model(e, holdout_campaigns=h).pipeline.stages[-1].coefficients[0] for e, h in
               ((examples, 1), (examples, 0), (examples.where("broadcast_id = 1"), 0))]
    assert weights[0] == weights[1] > weights[2] + 0.01
