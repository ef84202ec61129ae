"""Dict literals holding any Python value, reduced to flat ones.

A record may carry keys that nobody reads, with lists, dicts or any other
literal as values.  Here each such container is replaced by ``None``, and every
string by a plain one-line literal, so that the flat parser can read the rest.
A literal that Python would refuse stays refused: unbalanced brackets, a list as
a key, text joined to bytes.

The text is cut into tokens once, which settles what is quoted.  Containers are
then replaced from the innermost outwards, one level in each pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotide.functions import pyliteral as lit

# Brackets open at once that Python allows within the outer braces.
MAX_NESTING = 199


def _string_token() -> str:
    """Any str or bytes literal: plain, raw or in triple quotes."""
    forms = [lit.STR_LITERAL, lit.BYTES_LITERAL]
    for q in "'\"":
        inner = rf"{q}(?!{q}{q})"
        forms.insert(0, rf"[uU]?{q * 3}(?:{lit.str_item(q)}|\n|{inner})*+{q * 3}")
        forms.insert(0, rf"[bB]{q * 3}(?:{lit.bytes_item(q)}|\n|{inner})*+{q * 3}")
        for prefix, char in (("[rR]", r"\x01-\x{10ffff}"), ("(?:[bB][rR]|[rR][bB])", r"\x01-\x7f")):
            forms.append(rf"{prefix}{q * 3}(?:[{char}&&[^{q}\\]]|\\[{char}]|{inner})*+{q * 3}")
            forms.append(rf"{prefix}{q}(?:[{char}&&[^{q}\\\n]]|\\[{char}])*+{q}")
    return "|".join(forms)


_SPACE = r"[ \t\f\n]++|\\\n|#[^\n]*+"
_EMPTY_SET = r"set[ \t\f\n]*+\([ \t\f\n]*+\)"
_TOKEN = rf"{_SPACE}|{_string_token()}|{_EMPTY_SET}|\.\.\.|{lit.UNSIGNED_NUMBER}|{lit.NAMED_VALUE}|[\s\S]"

# Tokens stand on lines of their own.  "[]" stands for a value that cannot be a key: a list, dict or set.
_REAL = r"[0-9.][^\njJ]*+"
_KEY = (
    rf"(?:'[^']*+'|b\"[^\"]*+\"|(?:[+-]\n)?+{_REAL}(?:[jJ]|\n[+-]\n{_REAL}[jJ])?+|None|True|False)"
)
_ANY = rf"(?:{_KEY}|\[\])"


def _several(item: str) -> str:
    return rf"\n(?:{item}\n,\n)*+(?:{item}\n)?+"


_IN_PARENTHESES = rf"\(\n({_ANY})\n\)"
_TUPLE_KEY = rf"\({_several(_KEY)}\)"
_PAIR = rf"{_KEY}\n:\n{_ANY}"
_CONTAINER = rf"\[{_several(_ANY)}\]|\({_several(_ANY)}\)|\{{{_several(_PAIR)}\}}|\{{{_several(_KEY)}\}}"

# Characters of a string that later steps could take for something else.
_HIDDEN = "'[](){}\n\r\x00"


def _plain_str(value: Column) -> Column:
    """A one-line str literal without brackets or quotes inside."""
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for char in _HIDDEN:
        value = F.replace(value, F.lit(char), F.lit(f"\\x{ord(char):02x}"))
    return F.concat(F.lit("'"), value, F.lit("'"))


def _plain_bytes(hexed: Column) -> Column:
    return F.concat(F.lit('b"'), F.regexp_replace(hexed, "(..)", r"\\x$1"), F.lit('"'))


def _plain_token(token: Column) -> Column:
    body = F.regexp_extract(token, r"""^[a-zA-Z]*+('''|\"\"\"|'|")([\s\S]*)\1$""", 2)
    return (
        F.when(token.rlike(r"^[uU]?['\"][\s\S]*['\"]$"), _plain_str(lit.decode_str_body(body)))
        .when(token.rlike(r"^[rR]['\"]"), _plain_str(body))
        .when(token.rlike(r"^[bB]['\"]"), _plain_bytes(lit.bytes_body_hex(body)))
        .when(token.rlike(r"^[bBrR]{2}['\"]"), _plain_bytes(F.hex(F.encode(body, "UTF-8"))))
        .when(token == "...", F.lit("None"))
        .when(token.startswith("set"), F.lit("[]"))
        .when((F.length(token) > 1) | token.rlike(r"[0-9\[\](){},:+-]"), token)
        .otherwise(F.lit("?"))  # No token of a literal: nothing accepts it.
    )


def _depth(tokens: Column) -> Column:
    """The most brackets open at once."""

    def step(state: Column, bracket: Column) -> Column:
        now = state["now"] + F.when(bracket.isin("[", "(", "{"), 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    brackets = F.filter(tokens, lambda t: t.isin(*"[](){}"))
    return F.aggregate(brackets, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), step, lambda s: s["most"])


def _without_innermost(text: Column) -> Column:
    text = F.regexp_replace(text, _IN_PARENTHESES, "$1")
    return F.regexp_replace(F.regexp_replace(text, _TUPLE_KEY, "None"), _CONTAINER, "[]")


def _reduced(tokens: Column) -> Column:
    """Flat dict text of the tokens between the outer braces."""
    text = F.array_join(tokens, "\n")
    # Neighbouring strings are one string; no quote or line break is left within them.
    text = F.replace(F.replace(text, F.lit("'\n'"), F.lit("")), F.lit('"\nb"'), F.lit(""))
    passes = F.array_repeat(F.lit(0), F.least(_depth(tokens), F.lit(MAX_NESTING)))
    text = F.aggregate(passes, text, lambda t, _: _without_innermost(t))
    return F.concat(F.lit("{\n"), F.replace(text, F.lit("[]"), F.lit("None")), F.lit("\n}"))


def flattened(text: Column) -> Column:
    """``text`` as a flat dict literal with the same plain values, or null if it is no dict literal.

    More than MAX_NESTING levels within the outer braces are refused, as Python does.
    """
    unix = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    tokens = F.filter(F.regexp_extract_all(unix, F.lit(_TOKEN), 0), lambda t: ~t.rlike(rf"^(?:{_SPACE})$"))
    braced = lit.let(
        F.transform(tokens, _plain_token),
        lambda ts: F.when(
            (F.size(ts) > 1) & (F.get(ts, F.lit(0)) == "{") & (F.get(ts, F.size(ts) - 1) == "}"),
            _reduced(F.slice(ts, 2, F.greatest(F.size(ts) - 2, F.lit(0)))),
        ),
    )
    return lit.let(braced, lambda flat: F.when(flat.rlike(lit.DICT_LITERAL), flat))
