"""Laws of the gate, checked on generated messages."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventgate.operators import quality_gate

from .cases import MEMBERS, SALE_V1

values = st.one_of(
    st.none(), st.booleans(), st.integers(-10, 10 ** 20), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5), st.just("2021-03-01"),
)


@st.composite
def messages(draw):
    members = dict(MEMBERS)
    for k in list(members):
        if draw(st.booleans()):
            members[k] = json.dumps(draw(values))
        if draw(st.integers(0, 9)) == 0:
            members.pop(k)
    order = draw(st.permutations(list(members)))
    sep = draw(st.sampled_from([",", " , ", ",\n\t"]))
    extra = draw(st.sampled_from(["", ',"extra":{"date":1}', ',"EVENT_NAME":1']))
    body = sep.join(f'"{k}":{members[k]}' for k in order)
    return ("{" + body + extra + "}").encode(), ("{" + ",".join(f'"{k}":{members[k]}' for k in members) + "}").encode()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=60))
def test_order_space_and_extra_members_never_change_the_verdict(spark, batch):
    rows = []
    for i, (shuffled, plain) in enumerate(batch):
        rows += [(2 * i, shuffled), (2 * i + 1, plain)]
    df = spark.createDataFrame(rows, "message_id bigint, value binary")
    got = {r[0]: r[1] for r in quality_gate(df, SALE_V1).select("message_id", "reason").collect()}
    assert len(got) == len(rows)
    for i in range(len(batch)):
        assert got[2 * i] == got[2 * i + 1]


def test_accepted_plus_rejected_is_input(spark, data_dir):
    import os

    from eventgate.jobs.common import Tables

    from pyspark.sql import functions as F

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    for p in t.ingested()[:2]:
        ing = t.ingest(p.key)
        n = t.messages(p.subscription).count()
        counts = {r[0]: r[1] for r in ing.gated.groupBy(F.col("reason").isNull()).count().collect()}
        assert sum(counts.values()) == n and counts.get(True, 0) > 0
