"""Customer histories, sessions and attribution against plain Python over the same
records, and on made-up rows in which one customer holds most of the log."""

import collections
import datetime as dt
import json
import random

import pytest

import expected
import model
from conftest import data_dir
from emberlake.operators import customers as C
from emberlake.operators.series import in_order
from emberlake.plans import customer_jobs as J


def accepted(folder):
    """(coordinates, record, envelope, payload) of every accepted record."""
    for at, rec in expected.routed(folder).items():
        if rec["outcome"] == "accepted":
            payload = rec["obj"].get("payload")
            yield at, rec, rec["obj"], payload if isinstance(payload, dict) else {}


def text(value):
    return value if isinstance(value, str) else None


def plain_history(records):
    """{customer: [(plan, from, to)]} of (customer, plan, occurred, delivery) tuples."""
    latest = collections.defaultdict(dict)
    for ref, plan, at, delivery in records:
        latest[ref][at] = max(latest[ref].get(at, (delivery, plan)), (delivery, plan))
    out = {}
    for ref, steps in latest.items():
        periods = []
        for at in sorted(steps):
            if not periods or periods[-1][0] != steps[at][1]:
                periods.append((steps[at][1], at))
        ends = [p[1] for p in periods[1:]] + [None]
        out[ref] = [(plan, since, to) for (plan, since), to in zip(periods, ends)]
    return out


def signups(folder):
    return [
        (p["customer_id"], p["plan"], model.instant(o["occurred_at"]), (r["log_time"], at))
        for at, r, o, p in accepted(folder)
        if o["event_type"] == "signup" and text(p.get("customer_id")) and text(p.get("plan"))
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_history_and_plans_of_transactions(spark, folder):
    history = plain_history(signups(folder))
    got = J.customer_plan_history(spark, data_dir(folder)).collect()
    want = sorted((ref, *period, period[2] is None) for ref, periods in history.items() for period in periods)
    assert sorted(map(tuple, got), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])
    found = {(r.topic, r.partition, r.offset): r for r in J.transaction_plan_asof(spark, data_dir(folder)).collect()}
    silver = expected.silver(folder)
    assert found.keys() == silver.keys()
    for at, s in silver.items():
        r, when = found[at], s["occurred_at"]
        fits = [(p, a) for p, a, b in history.get(s["customer_ref"], []) if a <= when and (b is None or when < b)]
        assert (r.plan, r.plan_since) == (fits[0] if fits else (None, None))
        assert (r.event_id, r.occurred_at, r.amount, r.currency, r.customer_ref) == (
            s["event_id"], when, s["amount"], s["currency"], s["customer_ref"]
        )


def plain_sessions(events, gap):
    """{(customer, start): [end, events, page views]} of (id, customer, time, type) tuples."""
    out, last = {}, {}
    for _, ref, at, kind in sorted(events, key=lambda e: (e[1], e[2], e[0])):
        start, before = last.get(ref, (None, None))
        if before is None or at - before > gap:
            start = at
        session = out.setdefault((ref, start), [at, 0, 0])
        session[0], session[1], session[2] = at, session[1] + 1, session[2] + (kind == "page_view")
        last[ref] = (start, at)
    return out


def first_copies(folder, keep):
    first = {}
    for at, r, o, p in accepted(folder):
        if keep(at, o, p):
            first[o["event_id"]] = min(first.get(o["event_id"], (r["log_time"], at, o, p)), (r["log_time"], at, o, p), key=lambda x: x[:2])
    return first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_telemetry_sessions(spark, folder):
    first = first_copies(folder, lambda at, o, p: at[0] == "events.telemetry" and text(p.get("customer_id")) is not None)
    events = [(i, p["customer_id"], model.instant(o["occurred_at"]), o["event_type"]) for i, (_, _, o, p) in first.items()]
    want = plain_sessions(events, dt.timedelta(minutes=30))
    got = J.telemetry_sessions(spark, data_dir(folder)).collect()
    assert {(r.customer_ref, r.session_start): [r.session_end, r.events, r.page_views] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_attribution(spark, folder):
    views = collections.defaultdict(list)
    for i, (_, _, o, p) in first_copies(
        folder, lambda at, o, p: o["event_type"] == "page_view" and text(p.get("customer_id")) is not None and text(p.get("page")) is not None
    ).items():
        views[p["customer_id"]].append((model.instant(o["occurred_at"]), i, p["page"]))
    want = collections.defaultdict(lambda: [0, 0.0])
    for _, _, o, p in first_copies(folder, lambda at, o, p: o["event_type"] == "transaction" and model.amount(p) is not None).values():
        when = model.instant(o["occurred_at"])
        seen = [v for v in views.get(text(p.get("customer_id")), []) if when - dt.timedelta(days=1) <= v[0] <= when]
        group = want[max(seen)[2] if seen else None, model.currency(p)]
        group[0], group[1] = group[0] + 1, group[1] + model.amount(p)
    got = {(r.page, r.currency): (r.purchases, r.amount) for r in J.purchase_attribution(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys() and any(page for page, _ in want)
    assert all(got[k][0] == n and got[k][1] == pytest.approx(amount) for k, (n, amount) in want.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_retention(spark, folder):
    weeks = collections.defaultdict(set)
    for _, _, o, p in accepted(folder):
        if text(p.get("customer_id")) is not None:
            day = model.instant(o["occurred_at"]).date()
            weeks[p["customer_id"]].add(day - dt.timedelta(days=day.weekday()))
    active = collections.Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    got = J.weekly_retention_cohorts(spark, data_dir(folder)).collect()
    assert {(r.cohort_week, r.weeks_later): r.active_customers for r in got} == active and len(got) == len(active)
    for r in got:
        assert r.cohort_size == active[r.cohort_week, 0] and r.retention == r.active_customers / r.cohort_size


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_profile(spark, folder):
    blank = lambda: {"crm": (False, None, None), "orders": 0, "sales": {}, "telemetry": set(), "seen": []}
    people = collections.defaultdict(blank)
    for i, country, segment in expected.rows(folder, "select customer_id, country_code, segment from '{dir}/crm_customers.parquet'"):
        people[f"cust-{i}"]["crm"] = (True, country, segment)
    for i, at in expected.rows(folder, "select customer_id, created_at from '{dir}/shop_orders.parquet' where customer_id is not null"):
        people[f"cust-{i}"]["orders"] += 1
        people[f"cust-{i}"]["seen"].append(expected.naive(at))
    for at, r, o, p in accepted(folder):
        if text(p.get("customer_id")):
            person, when = people[p["customer_id"]], model.instant(o["occurred_at"])
            person["seen"].append(when)
            if at[0] == "events.telemetry":
                person["telemetry"].add(o["event_id"])
            if at in expected.silver(folder):
                person["sales"][when, r["log_time"], at] = (o["event_id"], model.amount(p), model.currency(p))
    want = {}
    for ref, x in people.items():
        last = x["sales"][max(x["sales"])][1:] if x["sales"] else (None, None)
        seen = (min(x["seen"]), max(x["seen"])) if x["seen"] else (None, None)
        want[ref] = (*x["crm"], x["orders"], len({e for e, *_ in x["sales"].values()}), *last, len(x["telemetry"]), *seen)
    got = J.customer_profile(spark, data_dir(folder)).collect()
    assert {r.customer_ref: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@pytest.fixture
def many_stretches(spark):
    """Keeps small partitions of a sort apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_customer_over_many_tasks(spark, many_stretches):
    """Most of these made-up events belong to one customer, so that its history
    crosses several stretches of the sort, some of which hold no plan at all."""
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        ref = "hot" if i % 10 else f"c{i % 70}"
        kind = "signup" if i < 40 or i > 2950 else rng.choice(["page_view", "click", "transaction"])
        at = start + dt.timedelta(minutes=rng.choice([1, 29, 30, 31]) * rng.randrange(1, 900) if i >= 40 else i)
        topic = "events.transactions" if kind == "transaction" else "events.telemetry"
        payload = {"customer_id": ref, "plan": rng.choice("abc"), "amount": 1, "currency": "EUR"}
        rows.append((topic, 0, i, start + dt.timedelta(seconds=i), f"e{i}", kind, at, ref, 1.0, payload["plan"], json.dumps(payload)))
    kind = (
        "topic string, partition int, offset long, log_time timestamp, event_id string, event_type string, "
        "occurred_at timestamp, customer_ref string, amount double, plan string, note string"
    )
    df = spark.createDataFrame(rows, kind).repartition(7)
    history = plain_history([(r[7], r[9], r[6], (r[3], r[:3])) for r in rows if r[5] == "signup"])
    assert in_order(df, ["customer_ref", "occurred_at"]).filter("customer_ref = 'hot'").select("_pid").distinct().count() > 3
    periods = C.plan_history(df)
    assert {(r.customer_ref, r.valid_from): (r.plan, r.valid_to) for r in periods.collect()} == {
        (ref, a): (p, b) for ref, steps in history.items() for p, a, b in steps
    }
    sold = df.filter("event_type = 'transaction'").select("offset", "customer_ref", "occurred_at")
    matched = C.as_of(sold, periods.withColumnRenamed("valid_from", "since"), "customer_ref", "occurred_at", "since", "plan", ["offset"])
    found = {r.offset: r.plan for r in matched.collect()}
    for r in rows:
        if r[5] == "transaction":
            fits = [p for p, a, b in history.get(r[7], []) if a <= r[6] and (b is None or r[6] < b)]
            assert found.pop(r[2]) == (fits[0] if fits else None)
    assert not found
    want = plain_sessions([(r[4], r[7], r[6], r[5]) for r in rows if r[0] == "events.telemetry"], dt.timedelta(minutes=30))
    got = {(r.customer_ref, r.session_start): [r.session_end, r.events, r.page_views] for r in C.sessions(df).collect()}
    assert got == want
