"""Recovery of oddly written readings against a plain reading of the same rules; all records are made up."""

import json
import re
import tempfile

from tidewater.operators.recovery import quarantined, recover

TEXTS = [
    "s1 5 7", "s1  5 7", " s1,5,\t7", "s1\t+5\t-7 extra", "s1 ٤٢ ७", "s1 5 7.0", "s1 5", "", "   ", None, "s1 5 7\r", ",, s1 , 5 , 7 ,,",
    "s1 9223372036854775808 1", "s1 -9223372036854775808 2147483647 ", "s1  5 2147483648", "{s1  5 7", "é x  5 𝟗", "s1 5 7 ", "s1  -  7", "s1 1_0  7",
    '{"id": "a", "ts": "5", "vc": 7}', '{"id": "a", "ts": "+٥", "vc": "-7"}', '{"id": 1, "ts": "5", "vc": "7"}', '{"id": "a", "ts": 5, "vc": "7.0"}',
    '{"id": "a", "ts": 5.0, "vc": "7"}', '{"id": "a", "ts": 1e3, "vc": "7"}', '{"id": "a", "ts": "5", "vc": null}', '{"id": "a", "ts": "5"}',
    '{"id": "a", "ts": "5", "vc": "7"} x', ' {"id": "a b", "ts": "5", "vc": "7", "more": [1]} ', '["a", "5", "7"]', '{"id": "a", "ts": 5, "vc": 7}',
    '{"id": "a", "ts": " 5", "vc": "7"}', '{"id": "", "ts": "5", "vc": "7"}', '{"id": "a", "ts": true, "vc": "7"}',
]


def number(x, bits):
    if type(x) is int or isinstance(x, str) and re.fullmatch(r"[+-]?\d+", x):
        return int(x) if -(1 << bits - 1) <= int(x) < 1 << bits - 1 else None


def plain(text, is_record):
    """The reading of a text, and whether the strict rules take it."""
    if text is None:
        return None, False
    found = None
    if not text.startswith("{"):
        fields = re.split("[ \t,]+", text.strip(" \t,"))
        if len(fields) >= 3:
            found = fields[0], number(fields[1], 64), number(fields[2], 32)
    if is_record and (found is None or None in found):
        try:
            o = json.loads(text)
            found = (o.get("id"), number(o.get("ts"), 64), number(o.get("vc"), 32)) if isinstance(o, dict) and isinstance(o.get("id"), str) else None
            strict = found and type(o["ts"]) is int and type(o["vc"]) is int
        except ValueError:
            found, strict = None, False
    elif not is_record:
        strict = re.fullmatch(r"[^ ]* [+-]?[0-9]+ [+-]?[0-9]+( .*)?", text, re.S) and found and None not in found
    else:
        strict = False
    return (None if found is None or None in found else found), bool(strict)


def test_recovered_readings(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS) if t is not None] * 2, "seq bigint, line string")
    topics = spark.createDataFrame(
        [(t, 0, i, x) for t in ("levels", "retry") for i, x in enumerate(TEXTS)], "topic string, kafka_partition int, kafka_offset bigint, record_value string"
    )
    want = set()
    for i, text in enumerate(TEXTS):
        for source, partition in (("sensor_lines", -1), ("levels", 0), ("retry", 0)):
            found, strict = plain(text, partition == 0)
            if found and not strict:
                want.add((source, partition, i, *found))
    out = tempfile.mkdtemp(prefix="tidewater-test-")
    records = quarantined(lines, topics)
    assert recover(records.where("position < 9"), out).count() > 0
    for _ in range(2):
        got = [tuple(r) for r in recover(records, out).collect()]
        assert len(got) == len(want) and set(got) == want
    left = spark.read.parquet(f"{out}/quarantine")
    assert left.count() == records.count() - len(want)
