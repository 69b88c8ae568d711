"""Ingestion jobs against brute-force Python statements of their rules."""

from collections import Counter

import pytest

from quoteflow.schemas import RAW_FIELDS
from quoteflow.sources import messages as M
from quoteflow.sources import responses as R
from quoteflow.sources.tables import read_table
from tests.compare import norm
from tests.pyref import load_object, quote_from


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_stamp_quotes_and_failures(spark, folder):
    responses = read_table(spark, folder, "api_responses")
    src = responses.collect()
    want, fail = [], []
    for r in src:
        obj = load_object(r.body) if r.status is not None and r.status < 400 else None
        if obj is not None:
            want.append(quote_from(obj, r.symbol, r.fetched_at))
        else:
            reason = "no_response" if r.status is None else "http_error" if r.status >= 400 else "not_json"
            fail.append((r.symbol, r.fetched_at, r.status, reason))
    assert bag(R.stamp_quotes(responses).collect()) == bag(want)
    assert bag(R.failed_responses(responses).collect()) == bag(fail)


def test_decode_and_quarantine(spark, folder):
    messages = read_table(spark, folder, "quote_messages")
    want, bad = [], []
    for m in messages.collect():
        reason = None
        if m.value is None:
            reason = "null_value"
        else:
            try:
                text = bytes(m.value).decode("utf-8")
            except UnicodeDecodeError:
                reason = "not_utf8"
            else:
                obj = load_object(text)
                if obj is None:
                    reason = "not_json"
                elif not isinstance(obj.get("symbol"), str) or obj.get("symbol") == "":
                    reason = "no_symbol"
        if reason is None:
            want.append((m.partition, m.offset) + quote_from(obj, from_body=True))
        else:
            bad.append((m.partition, m.offset, m.timestamp, reason))
    assert bag(M.decode_messages(messages).collect()) == bag(want)
    assert bag(M.undecodable_messages(messages).collect()) == bag(bad)


def test_message_roundtrip_is_exact(spark, folder):
    raw = read_table(spark, folder, "raw_quotes")
    messages = M.encode_messages(raw)
    import json
    for m in messages.limit(50).collect():
        obj = json.loads(bytes(m.value).decode("utf-8"))
        assert sorted(obj) == sorted(RAW_FIELDS)
    back = M.decode_messages(messages.selectExpr("key", "value", "0 AS partition", "0L AS offset"), keep=())
    want = [r for r in raw.collect() if r.symbol]
    got = back.select(*RAW_FIELDS).collect()
    # Bit-exact: compare the doubles' exact representation, NaN included.
    def exact(rows):
        return Counter(tuple(repr(v) for v in r) for r in rows)

    assert exact(got) == exact(want)


def test_encoded_values_parse_back_to_rows(spark, folder):
    import json

    raw = read_table(spark, folder, "raw_quotes")
    pairs = M.encode_messages(raw).collect()
    rows = raw.collect()
    parsed = [tuple(json.loads(bytes(p.value).decode("utf-8"))[k] for k in RAW_FIELDS) for p in pairs]
    assert bag(parsed) == bag(rows)
    keys = Counter(None if p.key is None else bytes(p.key).decode() for p in pairs)
    assert keys == Counter(r.symbol for r in rows)
