"""Reports and operators over all sample messages against plain Python.

The verdicts come from the one-message-at-a-time rules of ``verdict_oracle``; the reports
are then plain loops over them.
"""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventgate.jobs import backfill, broker, ingestion, operators, reports, streams
from eventgate.jobs.common import Tables
from eventgate.operators.rules import RAISING
from eventgate.plans import visits

from . import verdict_oracle as rules

EPOCH = dt.datetime(1970, 1, 1)
KEYS = ("registration_v1", "sale_complete_v1", "sale_complete_v2", "page_view_v1", "ping_v1")
CHOICES = ("BOOLEAN", "INTEGER", "FLOAT", "DATE", "TIMESTAMP", "STRING")


class World:
    """The messages with their verdicts under each key, worked out in Python."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.tables = spark, folder, Tables(spark, folder)
        self.messages = [r.asDict() | {"value": bytes(r["value"])} for r in self.tables.messages().collect()]
        for m in self.messages:
            text = rules.decode(m["value"])
            ok, doc = rules.parse(text) if text is not None else (False, None)
            m["doc"] = doc if ok and isinstance(doc, dict) else None
        self.fields = {k: [(f.name, f.type) for f in s.fields] for k, s in self.tables.schemas.items()}
        self.judged = {}
        for key in KEYS:
            name = self.tables.schema(key).default_subscription
            self.judged[key] = [(m, *rules.verdict(m["value"], self.fields[key])) for m in self.messages if m["subscription"] == name]

    def accepted(self, key):
        return [(m, values) for m, reason, values in self.judged[key] if reason is None]

    def objects(self, key):
        return [m for m, _, _ in self.judged[key] if m["doc"] is not None]

    def run(self, job):
        return Counter(tuple(r) for r in job(self.spark, self.folder).collect())


@pytest.fixture(scope="module")
def world(spark, data_dir):
    return World(spark, os.path.join(data_dir, "sf0.01"))


def at(micros):
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def utc_day(moment):
    return moment.date()


def test_single_rules(world):
    objects = [m for m in world.objects("sale_complete_v1")]
    names = [n for n, _ in world.fields["sale_complete_v1"]]
    whole = [m for m in objects if all(n in m["doc"] for n in names)]

    def seen(job):
        return Counter((r["message_id"], r["received_at"]) for r in job(world.spark, world.folder).collect())

    def expect(test):
        return Counter((m["message_id"], m["received_at"]) for m in whole if test(m["doc"]))

    number = lambda v: isinstance(v, rules.Num)
    instant = lambda d: rules.epoch_seconds(d["event_timestamp"])
    assert seen(operators.check_event_timestamp_job) == expect(lambda d: number(d["event_timestamp"]) and not d["event_timestamp"].integer)
    assert seen(operators.check_event_name_job) == expect(lambda d: isinstance(d["event_name"], str))
    assert seen(operators.check_event_version_job) == expect(lambda d: d["event_version"] is True or number(d["event_version"]) and d["event_version"].integer and int(d["event_version"].text) >= 1)
    assert seen(operators.check_partition_date_job) == expect(
        lambda d: number(d["event_timestamp"]) and not d["event_timestamp"].integer and instant(d) is not None and rules.strict_date(d["date"]) == rules.day_of(instant(d), "UTC"))
    days = Counter((m["message_id"], m["received_at"], rules.strict_date(m["doc"]["date"])) for m in objects if "date" in m["doc"])
    assert Counter((r["message_id"], r["received_at"], r["partition_date"]) for r in operators.parse_partition_date_job(world.spark, world.folder).collect()) == days
    days = Counter((m["message_id"], m["received_at"], rules.day_of(instant(m["doc"]), "UTC") if instant(m["doc"]) is not None else None) for m in objects if "event_timestamp" in m["doc"])
    assert Counter((r["message_id"], r["received_at"], r["event_date"]) for r in operators.derive_event_date_job(world.spark, world.folder).collect()) == days


def test_daily_reports(world):
    days = defaultdict(list)
    for _, v in world.accepted("registration_v1"):
        days[v["date"]].append(v)
    assert world.run(reports.daily_registrations) == Counter((d, len(v), sum(x["string_2"] is not None for x in v)) for d, v in days.items())
    days = defaultdict(list)
    for _, v in world.accepted("page_view_v1"):
        days[v["date"]].append(v)
    assert world.run(reports.daily_page_views) == Counter(
        (d, len(v), len({x["user_id"] for x in v} - {None}), sum(x["duration_ms"] or 0 for x in v)) for d, v in days.items())
    days = defaultdict(list)
    for _, v in world.accepted("sale_complete_v2"):
        days[v["date"], v["currency"]].append(v["amount"] or 0.0)
    got = {(r["date"], r["currency"]): (r["n"], r["revenue"]) for r in reports.daily_revenue_by_currency(world.spark, world.folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v))) for k, v in days.items()}
    late = defaultdict(list)
    for m, v in world.accepted("sale_complete_v1"):
        late[v["date"]].append((m["publish_time"] - at(v["event_timestamp"])).total_seconds())
    got = {r["date"]: (r["n"], r["n_late"], r["max_delay_s"]) for r in reports.late_events_by_day(world.spark, world.folder).collect()}
    assert got == {d: (len(v), sum(x > 3600 for x in v), pytest.approx(max(v))) for d, v in late.items()}
    counts = [Counter(v["date"] for _, v in world.accepted(k)) for k in ("sale_complete_v1", "sale_complete_v2")]
    assert world.run(reports.version_rollout_by_day) == Counter((d, counts[0][d], counts[1][d]) for d in counts[0] | counts[1])


def test_reports_per_key_and_field(world):
    want = {name: Counter() for name in ("foreign", "missing", "misfits", "nulls", "undeclared", "days")}
    for key in KEYS:
        event, version = key.rsplit("_v", 1)
        for (name, number), n in Counter((v["event_name"], v["event_version"]) for _, v in world.accepted(key)).items():
            if (name, number) != (event, int(version)):
                want["foreign"][key, name, number, n] += 1
        objects, fields = world.objects(key), world.fields[key]
        whole = [m["doc"] for m in objects if all(n in m["doc"] for n, _ in fields)]
        values = [v for _, v in world.accepted(key)]
        for name, kind in fields:
            want["missing"][key, name, len(objects), sum(name not in m["doc"] for m in objects)] += 1
            want["misfits"][key, name, len(whole), sum(not rules.typed(d[name], kind, name == "event_version")[0] for d in whole)] += 1
            want["nulls"][key, name, len(values), sum(v[name] is None for v in values)] += 1
        for name, n in Counter(n for m in objects for n in m["doc"] if n not in dict(fields)).items():
            want["undeclared"][key, name, n] += 1
        for day in {utc_day(m["publish_time"]) for m, _, _ in world.judged[key]}:
            rows = [reason for m, reason, _ in world.judged[key] if utc_day(m["publish_time"]) == day]
            want["days"][key, day, len(rows), rows.count(None)] += 1
    jobs = {"foreign": reports.foreign_envelopes, "missing": reports.missing_field_counts, "misfits": reports.field_type_violations,
            "nulls": reports.null_rate_by_field, "undeclared": reports.undeclared_members, "days": reports.acceptance_by_day}
    for name, job in jobs.items():
        assert world.run(job) == want[name], name


def _shared(world):
    """Per subscription its messages, each with its reasons by key."""
    out = defaultdict(list)
    for key in KEYS:
        for n, (m, reason, _) in enumerate(world.judged[key]):
            rows = out[m["subscription"]]
            if n == len(rows):
                rows.append((m, {}))
            rows[n][1][key] = reason
    return out


def test_rejects_of_shared_subscriptions(world):
    counts, apps, letters = Counter(), defaultdict(lambda: [0, 0]), defaultdict(set)
    topics = {r["subscription"]: r["dead_letter_topic"] for r in world.tables.subscriptions().collect()}
    for name, rows in _shared(world).items():
        for m, reasons in rows:
            context = (m["doc"] or {}).get("context")
            app = context.get("app") if isinstance(context, dict) else None
            for key, reason in reasons.items():
                if reason:
                    counts[key, reason] += 1
                    entry = apps[key, reason, app if isinstance(app, str) else None]
                    entry[0] += 1
                    entry[1] += None not in reasons.values()
            if topics[name] and all(r in RAISING for r in reasons.values()):
                letters[topics[name], name, m["message_id"], m["value"]].add(m["received_at"])
    assert world.run(reports.reject_reason_counts) == Counter((*k, n) for k, n in counts.items())
    assert world.run(streams.stream_reject_counts) == Counter((*k, n) for k, n in counts.items())
    assert world.run(reports.rejects_by_producer_app) == Counter((*k, *n) for k, n in apps.items())
    got = Counter((*r[:3], bytes(r[3]), *r[4:]) for r in reports.dead_letter_messages(world.spark, world.folder).collect())
    assert letters and got == Counter((*k, len(v), min(v)) for k, v in letters.items())


def test_one_scan_serves_all_versions_of_a_subscription(world):
    plan = reports.reject_reason_counts(world.spark, world.folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(subscription,sale_complete_subscription)") == 1


def test_routes_and_replays(world):
    want = Counter((m["message_id"], m["received_at"], tuple(k for k, r in sorted(reasons.items()) if r is None)) for m, reasons in _shared(world)["sale_complete_subscription"])
    assert Counter((r[0], r[1], tuple(r[2])) for r in ingestion.route_shared_subscription_job(world.spark, world.folder).collect()) == want
    replayed = [rules.verdict(m["value"], world.fields["sale_complete_v2"]) for m, reason, _ in world.judged["sale_complete_v1"] if reason == "missing_field"]
    got = ingestion.replay_rejects_into_v2(world.spark, world.folder).collect()
    assert Counter(r["transaction_id"] for r in got) == Counter(v["transaction_id"] for reason, v in replayed if reason is None)


def test_drafted_types(world):
    covered = {s.default_subscription for s in world.tables.schemas.values()}
    fixed = {"event_timestamp": "TIMESTAMP", "event_name": "STRING", "event_version": "INTEGER", "date": "DATE"}
    members = defaultdict(list)
    for m in world.messages:
        if m["subscription"] not in covered:
            for name, value in (m["doc"] or {}).items():
                members[m["subscription"], name].append(value)
    want = Counter()
    for (subscription, name), values in members.items():
        fits = {kind: sum(v is not None and rules.typed(v, kind, name == "event_version")[0] for v in values) for kind in CHOICES}
        best = fixed.get(name) or (max(CHOICES, key=lambda k: fits[k]) if max(fits.values()) else None)
        want[subscription, name, best, len(values), sum(v is not None for v in values) - fits.get(best, 0)] += 1
    assert want and world.run(reports.draft_schemas) == want


def _least(urls):
    return min((u.encode() for u in urls if u is not None), default=None)


def _views(world):
    """Per user the instants of views, each with its messages and least page."""
    users = defaultdict(lambda: defaultdict(list))
    for m, v in world.accepted("page_view_v1"):
        if v["user_id"] is not None:
            users[v["user_id"]][v["event_timestamp"]].append((m["message_id"], v["page_url"]))
    return users


def test_sessions_and_attribution(world):
    users, sessions = _views(world), Counter()
    for user, instants in users.items():
        groups = []
        for moment in sorted(instants):
            if not groups or moment - groups[-1][-1] > 1_800_000_000:
                groups.append([])
            groups[-1].append(moment)
        for g in groups:
            ends = [_least(u for _, u in instants[i]) for i in (g[0], g[-1])]
            sessions[user, at(g[0]), at(g[-1]), len({m for i in g for m, _ in instants[i]}), *(e and e.decode() for e in ends)] += 1
    assert world.run(ingestion.page_view_sessions) == sessions
    sales = Counter()
    for key in ("sale_complete_v1", "sale_complete_v2"):
        for m, v in world.accepted(key):
            views = users.get(v["user_id"], {})
            last = max((i for i in views if i <= v["event_timestamp"]), default=None)
            page = _least(u for _, u in views[last]) if last is not None else None
            sales[key, m["message_id"], v["user_id"], at(v["event_timestamp"]), at(last), page and page.decode()] += 1
    assert world.run(ingestion.purchase_attribution) == sales


def test_a_visit_goes_on_after_exactly_the_gap(spark):
    times = ["10:00:00", "10:30:00", "11:00:00", "11:30:00.000001", "11:59:59"]
    rows = [(i, "u", f"2026-03-01 {t}", None if i == 1 else f"p{i}") for i, t in enumerate(times)] + [(9, None, "2026-03-01 10:00:00", "p")]
    views = spark.createDataFrame(rows, "message_id long, user_id string, event_timestamp string, page_url string").withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp"))
    got = sorted((r["n_views"], r["entry_url"], r["exit_url"]) for r in visits.page_view_sessions(views).collect())
    assert got == [(2, "p3", "p4"), (3, "p0", "p2")]
    assert visits.attribute_sales(views.withColumnRenamed("event_timestamp", "sold_at").drop("page_url"), views.limit(0)).where("viewed_at IS NULL").count() == 6


def test_files_exported_twice(world, spark):
    files = defaultdict(list)
    for r in world.tables.archive_lines().collect():
        files[r["path"]].append((r["line_no"], r["line"]))
    exports = defaultdict(list)
    for path, lines in files.items():
        exports[path.rpartition("/")[0], tuple(sorted(lines))].append(path)
    want = Counter((p, len(files[p]), min(same) if p != min(same) else None) for same in exports.values() for p in same)
    assert world.run(backfill.reexported_archive_files) == want
    rows = [(p, n, line) for p in ("a/x", "a/y", "b/x", "a/z") for n, line in ((1, "one"), (2, "two" if p != "a/z" else "two "))]
    from eventgate.plans.backfill import reexported_files
    got = {r["path"]: r["same_as"] for r in reexported_files(spark.createDataFrame(rows, "path string, line_no long, line string")).collect()}
    assert got == {"a/x": None, "a/y": "a/x", "b/x": None, "a/z": None}


def test_approximate_reports_are_near_the_exact_figures(world):
    buyers = defaultdict(set)
    for _, v in world.accepted("sale_complete_v1"):
        buyers[v["date"]].add(v["user_id"])
    for r in broker.approx_daily_buyers(world.spark, world.folder).collect():
        assert r[1] == pytest.approx(len(buyers[r["date"]] - {None}), rel=0.1, abs=1)


def test_stream_of_all_keys_reports_every_message(world):
    got = {r["schema_key"]: tuple(r)[1:] for r in streams.stream_ingest_catalogue(world.spark, world.folder).collect()}
    for key in KEYS:
        n, accepted = len(world.judged[key]), len(world.accepted(key))
        assert got[key] == ("ingested", n, accepted, n - accepted)
