"""Dict literals with nested values and odd strings, compared with Python's own evaluation.

All texts are made up for the test.
"""

from __future__ import annotations

import ast
import math
import random
import struct
import warnings

import pytest
from pyspark.sql import functions as F

from thermotide.functions import pyliteral
from thermotide.operators.messages import parse_messages
from thermotide.plans import batch
from thermotide.schemas import MESSAGES

GOOD = "'epoch': 1.5, 'devicename': 'a', 'advertisement': b'\\x01['"
VALUES = [
    "[]", "[1, 2, ]", "[1 2]", "[,]", "(1,)", "()", "(,)", "(1)", "{}", "{1, 2}", "{1: [2, {3: (4, [5])}]}", "set()",
    "['] } ) ,', \"{[(\", b')}]']", "[[[[[['deep']]]]], [[]]]", "{[1]: 2}", "{(1, 2): 3}", "{(1, [2]): 3}", "{{1}}",
    "[1, (2, 3]", "[1", "]", "{'a': 1, 'b'}", "{'a', 'b': 1}", "{'epoch': 7, 'devicename': 'inner'}", "...", "[...]",
    "'x' 'y'", "'x' b'y'", "b'x' b'y'", "'''it's\n\"fine\" ]'''", '"""a"b""c"""', "r'\\d[' ", "rb'\\x'", "Br'\\''", "r'\\'",
    "[True, None, -1, +2.5e3, 1+2j, -3J]", "[-True]", "[--1]", "0x1F", "[0b12]", "[01]", "[1_000]", "[1__0]", "x", "[x]",
    "f'x'", "[f'x']", "' '' '", "'' ''", "[1] [2]", "[1]+[2]", "(1)+2j", "-(1)", "('a')", "[1, # two ]\n 2]", "['\\x4']",
    "\\\n5", "'a\nb'", "'\\[\\n\\\\'", "[" * 150 + "]" * 150, "[" * 199 + "]" * 199, "[" * 200 + "]" * 200, "[" * 5000,
    "[" + "1, " * 20_000 + "]", "'" + "long ] text " * 5_000 + "'", "1 2", "not 1", "[1 if 1 else 2]", "{**{}}", "[*()]",
]
FIELDS = [
    "{'epoch': 0x10, 'RSSI': -0b11, 'devicename': 'a', 'advertisement': b'', 'x': []}",
    "{'epoch': 0o17, 'RSSI': 0xF_F, 'devicename': 'a' 'b', 'advertisement': b'a' b'\\xff'}",
    "{'epoch': 1_0, 'devicename': r'\\n[', 'advertisement': rb'\\x00'}",
    "{'epoch': (5), 'devicename': '''K\u00fcche's\n''', 'advertisement': b'''\\x01\n'''}",
    "{'epoch': [5], 'devicename': 'a', 'advertisement': b''}",
    "{'epoch': 5, 'devicename': ('a',), 'advertisement': b''}",
    "{'epoch': 5, 'devicename': 'a\\\\', 'advertisement': b'\\\\', 'x': [1]}",
    "\n{'epoch': 5, 'devicename': '\\u00fc\\'\\x00', 'device': \"[\", 'advertisement': b'\\'', 'x': {}} # end\n",
    "{'epoch': 5, 'devicename': 'a', 'advertisement': b''}, {'x': 1}",
    "{'epoch': 5, 'x': [{'epoch': 6}], 'epoch': 7, 'devicename': 'a', 'advertisement': b''}",
]


def _expected(text):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # Unknown escapes.
        try:
            record = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    if not isinstance(record, dict) or type(record["epoch"]) not in (int, float):
        return None
    if not isinstance(record["devicename"], str) or not isinstance(record["advertisement"], bytes):
        return None
    return float(record["epoch"]), record.get("device"), record["devicename"], record.get("RSSI"), record["advertisement"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_records_agree_with_python(spark, ansi):
    texts = [f"{{{GOOD}, 'x': {v}}}" for v in VALUES] + [f"{{'x': {v}, {GOOD}}}" for v in VALUES] + FIELDS
    rows = [(str(i), bytearray(t.encode()), {}, None) for i, t in enumerate(texts)]
    got = {int(r.message_id): r for r in parse_messages(spark.createDataFrame(rows, MESSAGES)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        seen = (r.epoch, r.device, r.devicename, r.rssi, bytes(r.advertisement)) if r.ok else None
        assert seen == _expected(text), text[:200]


def test_floats_are_written_as_python_writes_them(spark, ansi):
    rng = random.Random(5)
    numbers = [0.0, -0.0, 5e-324, -5e-324, 1e-323, 1.5e-323, 1e-5, 9.5e-5, 1e-4, 0.1, 1e15, 1e16, 1.5e16, 1e22, 1e23, 1e100,
               1.7976931348623157e308, -2.5e-308, math.pi, 1709510833733.959]
    numbers += [rng.randrange(10**15, 2 * 10**15) / 1000 for _ in range(2000)]
    numbers += [rng.randrange(-999, 999) / 10 for _ in range(200)]
    numbers += [x for x in struct.unpack("3000d", rng.randbytes(24_000)) if math.isfinite(x)]
    frame = spark.createDataFrame([(x,) for x in numbers], "x double")
    wrong = [(text, x) for x, text in frame.select("x", pyliteral.repr_float(F.col("x"))).collect() if text != repr(x)]
    assert not wrong


def test_detections_without_a_frame_are_not_published(spark, table_dir):
    key = "0000181a-0000-1000-8000-00805f9b34fb"
    rows = [(1, 1.5, "A4:C1:38:00:00:01", "a", -5, data) for data in ({key: bytearray(b"\x01")}, {key: None}, {})]
    folder = table_dir("detections", rows)
    (back,) = batch.message_round_trip(spark, folder).collect()
    assert (back.epoch, back.device, back.devicename, back.rssi, bytes(back.advertisement)) == (1.5, rows[0][2], "a", -5, b"\x01")
    assert batch.rejected_detections(spark, folder).count() == 2
