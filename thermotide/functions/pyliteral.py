"""Python literal text as Spark column expressions.

Sensor records travel as the text of a Python dict literal holding a bytes
literal, e.g. ``{'epoch': 1709510833733.959, ..., 'advertisement': b'\\xa4\\xc18'}``.
This module reads and writes that text with built-in Spark SQL functions only
(regular expressions, ``transform`` and ``unhex``), so parsing and formatting
run inside the JVM next to the rest of the plan, never in a Python worker.

The flat form read here has one-line ``str`` (optional ``u`` prefix) and
``bytes`` literals, numbers, ``None``, ``True`` and ``False`` as values, which is
what producers write.  Texts with other values, such as lists or raw strings, are
first reduced to this form by :mod:`thermotide.functions.nested`.  The escape
``\\N{...}`` is not supported; text with it counts as malformed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Grammar (java.util.regex syntax)
# ---------------------------------------------------------------------------

_HEX = "[0-9a-fA-F]"


def str_item(q: str) -> str:
    """Some characters or an escape of a one-line str literal quoted by q."""
    return (
        rf"[^{q}\\\n\r\x00]++|\\x{_HEX}{{2}}|\\u{_HEX}{{4}}|\\U{_HEX}{{8}}"
        rf"|\\[^xuUN\n\r\x00]|\\\r?\n|\\\r"
    )


def bytes_item(q: str) -> str:
    """Some ASCII characters or an escape of a one-line bytes literal quoted by q."""
    plain = r"\x01-\x09\x0b\x0c\x0e-\x7f"
    return rf"[{plain}&&[^{q}\\]]++|\\x{_HEX}{{2}}|\\[{plain}&&[^x]]|\\\r?\n|\\\r"


STR_LITERAL = "[uU]?(?:" + "|".join(f"{q}(?:{str_item(q)})*+{q}" for q in "'\"") + ")"
BYTES_LITERAL = "[bB](?:" + "|".join(f"{q}(?:{bytes_item(q)})*+{q}" for q in "'\"") + ")"
_DIGITS = r"[0-9](?:_?[0-9])*+"
_EXP = rf"[eE][+-]?{_DIGITS}"
FLOAT_LITERAL = rf"(?:{_DIGITS}\.(?:{_DIGITS})?(?:{_EXP})?|\.{_DIGITS}(?:{_EXP})?|{_DIGITS}{_EXP})"
DEC_INT_LITERAL = r"(?:[1-9](?:_?[0-9])*+|0(?:_?0)*+)"
_OTHER_INT = r"(?:0[xX](?:_?[0-9a-fA-F])++|0[oO](?:_?[0-7])++|0[bB](?:_?[01])++)"
_SIGN = r"(?:[+-]\s*)?"
_END = r"(?![0-9a-zA-Z_.])"
_IMAGINARY = rf"(?:{FLOAT_LITERAL}|{_DIGITS})[jJ]"
_REAL = rf"(?:{FLOAT_LITERAL}|{_OTHER_INT}|{DEC_INT_LITERAL})"
UNSIGNED_NUMBER = rf"(?:{_IMAGINARY}|{_REAL}){_END}"
NAMED_VALUE = r"(?:None|True|False)(?![0-9a-zA-Z_])"
NUMBER_LITERAL = rf"{_SIGN}{_REAL}{_END}"
INT_LITERAL = rf"{_SIGN}(?:{_OTHER_INT}|{DEC_INT_LITERAL}){_END}"
_VALUE = (
    rf"(?:{BYTES_LITERAL}|{STR_LITERAL}|{_SIGN}(?:{_IMAGINARY}|{_REAL}(?:\s*[+-]\s*{_IMAGINARY})?){_END}|{NAMED_VALUE})"
)
PAIR = rf"({STR_LITERAL})\s*:\s*({_VALUE})"
DICT_LITERAL = rf"^[ \t]*\{{\s*(?:{PAIR}\s*,\s*)*+(?:{PAIR}\s*)?\}}\s*$"

# A record as str(dict) writes it, with every field in the producer's order and no escape in its texts.
_PLAIN_STR = "(" + "|".join(rf"{q}[^{q}\\\n\r\x00]*+{q}" for q in "'\"") + ")"
_PLAIN_BYTES = (
    "(b(?:" + "|".join(rf"{q}(?:[ -~&&[^{q}\\]]++|\\x{_HEX}{{2}}|\\[ -~&&[^x]])*+{q}" for q in "'\"") + "))"
)
_PLAIN_INT = "-?(?:0|[1-9][0-9]*+)"
USUAL_RECORD = (
    rf"^\{{'epoch': ({_PLAIN_INT}(?:\.[0-9]++)?), 'device': {_PLAIN_STR}, 'devicename': {_PLAIN_STR}, "
    rf"'RSSI': ({_PLAIN_INT}), 'advertisement': {_PLAIN_BYTES}\}}\z"
)

# Python's single-character escapes and the code each one stands for.
_ESCAPE_CODES = {
    "\\\\": 0x5C, "\\'": 0x27, '\\"': 0x22, "\\a": 0x07, "\\b": 0x08,
    "\\f": 0x0C, "\\n": 0x0A, "\\r": 0x0D, "\\t": 0x09, "\\v": 0x0B,
}

_STR_TOKEN = (
    rf"\\x{_HEX}{{2}}|\\u{_HEX}{{4}}|\\U{_HEX}{{8}}|\\[0-7]{{1,3}}|\\\r\n|\\[\s\S]|[\s\S]"
)
_BYTES_TOKEN = rf"\\x{_HEX}{{2}}|\\[0-7]{{1,3}}|\\\r\n|\\[\s\S]|[\s\S]"
_STR_START = "^[uU'\"]"
_READING_KEYS = ("epoch", "device", "devicename", "RSSI", "advertisement")
_CONTINUATION = ("\\\n", "\\\r\n", "\\\r")


def _lit(value: str) -> Column:
    return F.lit(value)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing value once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# ---------------------------------------------------------------------------
# Decoding literals
# ---------------------------------------------------------------------------


def _code_point_utf16_hex(cp: Column) -> Column:
    """UTF-16BE hex of a code point (surrogate pair above U+FFFF)."""
    low = F.lpad(F.hex(cp), 4, "0")
    off = cp - F.lit(0x10000)
    pair = F.concat(
        F.hex(F.lit(0xD800) + F.shiftright(off, 10)),
        F.hex(F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))),
    )
    return F.when(cp < F.lit(0x10000), low).otherwise(pair)


def _str_token_hex(t: Column) -> Column:
    rule = F.when(F.length(t) == 1, F.hex(F.encode(t, "UTF-16BE")))
    rule = rule.when(t.rlike(rf"^\\x{_HEX}{{2}}$"), F.concat(_lit("00"), F.substring(t, 3, 2)))
    rule = rule.when(t.rlike(rf"^\\u{_HEX}{{4}}$"), F.substring(t, 3, 4))
    rule = rule.when(
        t.rlike(rf"^\\U{_HEX}{{8}}$"),
        _code_point_utf16_hex(F.conv(F.substring(t, 3, 8), 16, 10).cast("long")),
    )
    rule = rule.when(
        t.rlike(r"^\\[0-7]{1,3}$"), F.lpad(F.conv(F.substring(t, 2, 3), 8, 16), 4, "0")
    )
    for cont in _CONTINUATION:
        rule = rule.when(t == cont, _lit(""))
    for esc, code in _ESCAPE_CODES.items():
        rule = rule.when(t == esc, _lit(f"{code:04X}"))
    # An unknown escape keeps its backslash.
    return rule.otherwise(F.concat(_lit("005C"), F.hex(F.encode(F.substring(t, 2, 1), "UTF-16BE"))))


def _bytes_token_hex(t: Column) -> Column:
    rule = F.when(F.length(t) == 1, F.hex(t))
    rule = rule.when(t.rlike(rf"^\\x{_HEX}{{2}}$"), F.substring(t, 3, 2))
    rule = rule.when(
        t.rlike(r"^\\[0-7]{1,3}$"),
        F.lpad(F.hex(F.conv(F.substring(t, 2, 3), 8, 10).cast("int").bitwiseAND(F.lit(0xFF))), 2, "0"),
    )
    for cont in _CONTINUATION:
        rule = rule.when(t == cont, _lit(""))
    for esc, code in _ESCAPE_CODES.items():
        rule = rule.when(t == esc, _lit(f"{code:02X}"))
    return rule.otherwise(F.concat(_lit("5C"), F.hex(F.substring(t, 2, 1))))


def decode_str_body(body: Column) -> Column:
    """Value of the text between a str literal's quotes."""
    tokens = F.regexp_extract_all(body, _lit(_STR_TOKEN), 0)
    slow = F.decode(F.unhex(F.array_join(F.transform(tokens, _str_token_hex), "")), "UTF-16BE")
    return F.when(F.instr(body, "\\") == 0, body).otherwise(slow)


def bytes_body_hex(body: Column) -> Column:
    """Hex, in either case, of the bytes that the text between a bytes literal's quotes stands for."""

    def after_x(part: Column) -> Column:
        return F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, 3, 1 << 30)))

    # Written as \\x, an escape needs no look at each character.  Doubled backslashes first: what is left then starts an escape.
    for escape, code in _ESCAPE_CODES.items():
        body = F.replace(body, _lit(escape), _lit(f"\\x{code:02x}"))

    def digits(text: Column) -> Column:
        # With two digits before it, the text's first part is like all others: two digits, then characters.
        parts = F.split(F.concat(_lit("00"), text), r"\\x")
        plain = F.substring(F.array_join(F.transform(parts, after_x), ""), 3, 1 << 30)
        tokens = F.regexp_extract_all(text, _lit(_BYTES_TOKEN), 0)
        # Most frames have no escapes but \x, which need no look at each character.
        only_x = F.instr(F.replace(text, _lit("\\x"), _lit("")), "\\") == 0
        return F.when(only_x, plain).otherwise(F.array_join(F.transform(tokens, _bytes_token_hex), ""))

    return let(body, digits)


def decode_str_literal(lit: Column) -> Column:
    """Value of a str literal such as ``'Kid\\'s'`` or ``u"x"``; null if lit is null."""
    before = F.when(F.lower(F.substring(lit, 1, 1)) == "u", 2).otherwise(1)
    return decode_str_body(F.substring(lit, before + 1, F.length(lit) - before - 1))


def decode_bytes_literal(lit: Column) -> Column:
    """Bytes of a bytes literal such as ``b'\\xa4\\xc18'``; null if lit is null."""
    return F.unhex(bytes_body_hex(F.substring(lit, F.lit(3), F.length(lit) - 3)))


def _whole_number(literal: Column) -> Column:
    """Decimal text of an int literal in any base; the text of other numbers."""
    text = F.regexp_replace(literal, r"[\s_]", "")
    number = text
    for letter, base in (("xX", 16), ("oO", 8), ("bB", 2)):
        digits = F.regexp_extract(text, rf"^[+-]?0[{letter}]([0-9a-fA-F]+)$", 1)
        number = F.when(digits != "", F.concat(F.regexp_extract(text, "^-?", 0), F.conv(digits, base, 10))).otherwise(number)
    return F.when(literal.rlike(r"^-?[0-9.]+$"), literal).otherwise(number)


def _last_value(keys: Column, values: Column, name: str) -> Column:
    """Literal text of the last pair whose key is name (Python keeps the last)."""
    pos = F.array_position(F.reverse(keys), F.lit(name))
    return F.when(pos > 0, F.try_element_at(values, (F.size(values) - pos + 1).cast("int")))


def _full(pattern: str) -> str:
    return rf"^(?:{pattern})$"


def usual_literals(text: Column) -> Column:
    """The literals of a reading's fields, a line for each, if text is a :data:`USUAL_RECORD`; else null.

    One regular expression then does for the whole record.
    """
    return let(F.regexp_replace(text, USUAL_RECORD, "$1\n$2\n$3\n$4\n$5"), lambda lines: F.when(lines != text, lines))


def parse_reading_columns(text: Column) -> dict[str, Column]:
    """Stage 1 of the record parse: the keys and the literals of their values.

    ``text`` is a flat dict literal, or null if the record is malformed or usual.
    The frame has the :func:`usual_literals` as ``_usual``.
    Returns columns to add with ``withColumns``; pass the frame on to
    :func:`raw_reading_columns` and then to :func:`typed_reading_columns`.  Splitting the stages keeps Catalyst from
    inlining the regular-expression scans into every consumer.
    """
    keys = F.transform(F.regexp_extract_all(text, _lit(PAIR), 1), decode_str_literal)
    return {
        "_syntax_ok": text.isNotNull() | F.col("_usual").isNotNull(),
        "_keys": keys,
        "_values": F.regexp_extract_all(text, _lit(PAIR), 2),
        "_usual": F.split("_usual", "\n"),
    }


def raw_reading_columns() -> dict[str, Column]:
    """Stage 2: the literal of each field of a reading, null if the record does not have it."""
    usual = F.col("_usual")
    return {
        f"_raw_{k}": F.when(usual.isNotNull(), F.get(usual, F.lit(i))).otherwise(_last_value(F.col("_keys"), F.col("_values"), k))
        for i, k in enumerate(_READING_KEYS)
    }


def typed_reading_columns() -> dict[str, Column]:
    """Stage 3: typed epoch, device, devicename, rssi, advertisement and ok.

    The literals are whole, so the first character tells a str or bytes literal.
    """
    syntax_ok = F.col("_syntax_ok")
    raw = {k: F.col(f"_raw_{k}") for k in _READING_KEYS}
    epoch = F.when(
        raw["epoch"].rlike(_full(NUMBER_LITERAL)),
        _whole_number(raw["epoch"]).try_cast("double"),
    )
    devicename = F.when(raw["devicename"].rlike(_STR_START), decode_str_literal(raw["devicename"]))
    advertisement = F.when(
        raw["advertisement"].rlike("^[bB]"), decode_bytes_literal(raw["advertisement"])
    )
    device = F.when(raw["device"].rlike(_STR_START), decode_str_literal(raw["device"]))
    rssi = F.when(
        raw["RSSI"].rlike(_full(INT_LITERAL)),
        _whole_number(raw["RSSI"]).try_cast("int"),
    )
    return {
        "_p_epoch": F.when(syntax_ok, epoch),
        "_p_devicename": F.when(syntax_ok, devicename),
        "_p_advertisement": F.when(syntax_ok, advertisement),
        "_p_device": F.when(syntax_ok, device),
        "_p_rssi": F.when(syntax_ok, rssi),
        "_p_has_device": syntax_ok & raw["device"].isNotNull(),
        "_p_has_rssi": syntax_ok & raw["RSSI"].isNotNull(),
    }


PARSE_TEMP_COLUMNS = ["_usual", "_syntax_ok", "_keys", "_values", *[f"_raw_{k}" for k in _READING_KEYS]]

# ---------------------------------------------------------------------------
# Formatting values as Python writes them (repr)
# ---------------------------------------------------------------------------

_NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"


def _shortest(x: Column) -> Column:
    """The fewest digits that read back as x, which Java's own text does not always have."""
    java = x.cast("string")
    shorter = [F.format_string(f"%.{digits}e", x) for digits in (0, 14, 15, 16)]
    return F.coalesce(*[F.when(text.try_cast("double") == x, text) for text in shorter], java)


def repr_float(x: Column) -> Column:
    """Python ``repr(float)``: shortest round-trip digits, '.0' on whole values."""
    text = _shortest(x)
    fixed = F.regexp_replace(x.try_cast("decimal(38,21)").cast("string"), r"0+$", "")
    fixed = F.when(fixed.endswith("."), F.concat(fixed, _lit("0"))).otherwise(fixed)
    exponent = F.regexp_extract(text, r"[eE][+-]?0*([0-9]+)$", 1)
    sci = F.concat(
        F.regexp_replace(F.regexp_extract(text, r"^(.*)[eE]", 1), r"\.?0*$", ""),
        F.when(text.rlike("[eE]-"), _lit("e-")).otherwise(_lit("e+")),
        F.when(F.length(exponent) < 2, _lit("0")).otherwise(_lit("")),
        exponent,
    )
    ax = F.abs(x)
    return (
        F.when(x.isNull(), _lit("None"))
        .when(F.isnan(x), _lit("nan"))
        .when(x == float("inf"), _lit("inf"))
        .when(x == float("-inf"), _lit("-inf"))
        .when(x == 0, x.cast("string"))  # "0.0" or "-0.0"
        .when((ax >= 1e-4) & (ax < 1e16), fixed)
        .otherwise(sci)
    )


def repr_int(x: Column) -> Column:
    """Python ``repr(int)``, 'None' for null."""
    return F.coalesce(x.cast("string"), _lit("None"))


def _char_repr(c: Column, quote: Column) -> Column:
    cp = F.ascii(c)
    return (
        F.when(c == "\\", _lit("\\\\"))
        .when((c == "'") & (quote == "'"), _lit("\\'"))
        .when(c == "\t", _lit("\\t"))
        .when(c == "\n", _lit("\\n"))
        .when(c == "\r", _lit("\\r"))
        .when(
            c.rlike(_NON_PRINTABLE),
            F.when(cp < 0x100, F.concat(_lit("\\x"), F.lower(F.lpad(F.hex(cp), 2, "0"))))
            .when(cp < 0x10000, F.concat(_lit("\\u"), F.lower(F.lpad(F.hex(cp), 4, "0"))))
            .otherwise(F.concat(_lit("\\U"), F.lower(F.lpad(F.hex(cp), 8, "0")))),
        )
        .otherwise(c)
    )


def repr_str(s: Column) -> Column:
    """Python ``repr(str)``, 'None' for null."""
    quote = F.when(F.instr(s, "'") > 0, F.when(F.instr(s, '"') > 0, _lit("'")).otherwise(_lit('"'))).otherwise(
        _lit("'")
    )
    needs_escape = s.rlike(rf"[\\']|{_NON_PRINTABLE}")
    chars = F.regexp_extract_all(s, _lit(r"(?s)."), 0)
    slow = F.array_join(F.transform(chars, lambda c: _char_repr(c, quote)), "")
    body = F.when(needs_escape, slow).otherwise(s)
    return F.when(s.isNull(), _lit("None")).otherwise(F.concat(quote, body, quote))


def _byte_repr(h: Column, quote: Column) -> Column:
    return (
        F.when(h == "5c", _lit("\\\\"))
        .when((h == "27") & (quote == "'"), _lit("\\'"))
        .when(h == "09", _lit("\\t"))
        .when(h == "0a", _lit("\\n"))
        .when(h == "0d", _lit("\\r"))
        .when((h >= "20") & (h <= "7e"), F.decode(F.unhex(h), "US-ASCII"))
        .otherwise(F.concat(_lit("\\x"), h))
    )


def repr_bytes(b: Column) -> Column:
    """Python ``repr(bytes)``, 'None' for null."""
    # Changing case costs much for each text, so all bytes are changed at once.
    hexed = F.lower(F.hex(b))
    pairs = F.regexp_extract_all(hexed, _lit("[0-9a-f]{2}"), 0)
    has_sq = F.array_contains(pairs, "27")
    has_dq = F.array_contains(pairs, "22")
    quote = F.when(has_sq & ~has_dq, _lit('"')).otherwise(_lit("'"))
    body = F.array_join(F.transform(pairs, lambda h: _byte_repr(h, quote)), "")
    return F.when(b.isNull(), _lit("None")).otherwise(F.concat(_lit("b"), quote, body, quote))


def dict_literal(pairs: list[tuple[str, Column, Column | None]]) -> Column:
    """Text of a Python dict literal from (key, value repr, present flag) triples.

    A pair whose present flag is false is left out, as ``str(dict)`` would
    never show a key the dict does not hold.
    """
    parts = []
    for key, value_repr, present in pairs:
        item = F.concat(_lit(f"'{key}': "), value_repr)
        parts.append(item if present is None else F.when(present, item))
    return F.concat(_lit("{"), F.concat_ws(", ", *parts), _lit("}"))
