"""Licences named in documents: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds every notice phrase and tag in one pass over a text.  What follows a
tag is a licence expression; a shunting-yard parser orders its ``AND``, ``OR`` and ``WITH``, which then tells
whether the allowed licences satisfy it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import flat_text as T

#: Notice phrases that are always looked for, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
ALLOWED = frozenset({"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc-by", "cc0", "public-domain", "unlicense"})

#: Identifiers without a digit, which running text could otherwise be taken for.
PLAIN_IDENTIFIERS = ALLOWED | frozenset(
    "beerware curl fair ftl gpl lgpl agpl icu ijg imagemagick info-zip json libpng libtiff ncsa net-snmp netcdf ntp openssl php postgresql psf qhull ruby "
    "sendmail sissl sleepycat tcl upl vim wtfpl xinetd xnet zed zlib".split()
)

_TAGGED = r"spdx[^a-z0-9]license[^a-z0-9]identifier:"
_EXPRESSION = re.compile(rf"(?i){_TAGGED}[ \t]*((?:(?!{_TAGGED})[^\r\n])*)".encode())
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: A token with what may stand before it inside an expression.
_NEXT = re.compile(r"""[\s"'`]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)""")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: A-Z to a-z, all other ASCII characters but letters and digits to spaces.
_WORDS = bytes(b if keep else 32 for b, keep in zip(T.LOWER.tolist(), T.ALNUM.tolist(), strict=True))

_COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expression string, permitted boolean"
)


def automaton() -> ahocorasick.Automaton:
    """All phrases between spaces, with their labels; the tag has none."""
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in NOTICES))
    found.make_automaton()
    return found


def label_of(identifier: str) -> str:
    """Short label of a licence identifier: no ``-only``, ``-or-later``, ``+`` or ``.0``, and no version for Creative Commons."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-\d[\d.]*$", "", name) if name.startswith("cc-by") else re.sub(r"(\.0)+$", "", name)


def parse_expression(text: str) -> list[str] | None:
    """Postfix order of a licence expression; None if it isn't one.

    ``WITH`` binds before ``AND``, ``AND`` before ``OR``; equal operators bind from the left.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand_next != (word not in _BINDING and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def _is_identifier(word: str) -> bool:
    return any(c.isdigit() for c in word) or word in PLAIN_IDENTIFIERS or word.startswith("licenseref-") or word.endswith("-exception")


def leading_expression(text: str) -> str:
    """The longest licence expression that ``text`` begins with; empty if there is none.

    Words count as licences if they look like identifiers or follow an operator in capitals.
    """
    end = at = depth = 0
    operand_next, before = True, ""
    while found := _NEXT.match(text, at):
        token, at = found[1], found.end()
        word = token.lower()
        if operand_next != (word not in _BINDING and token != ")"):
            break
        if token == "(":
            depth += 1
        elif token == ")":
            depth -= 1
            if depth < 0:
                break
        elif word in _BINDING:
            operand_next = True
        elif _is_identifier(word) or before in ("AND", "OR", "WITH"):
            operand_next = False
        else:
            break
        if not operand_next and not depth:
            end = at
        before = token
    return text[:end]


def evaluate(postfix: list[str], allowed: frozenset[str]) -> tuple[bool, set[str]]:
    """Whether ``allowed`` licences satisfy the expression, and the labels of all that it names."""
    stack: list[bool | str] = []
    labels: set[str] = set()
    exceptions = {postfix[k - 1] for k, token in enumerate(postfix) if token == "with"}
    for token in postfix:
        if token in ("and", "or"):
            b, a = stack.pop(), stack.pop()
            stack.append(a and b if token == "and" else a or b)
        elif token == "with":  # an exception only widens what its licence permits
            stack.pop()
        else:
            label = label_of(token)
            stack.append(label in allowed)
            if token not in exceptions:
                labels.add(label)
    return bool(stack[0]), labels


def scan(text: bytes, phrases: ahocorasick.Automaton, allowed: frozenset[str] = ALLOWED) -> tuple:
    """Words, notices (found by ``phrases``) and expressions of one text, in the order of the result's columns."""
    words = text.translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    base, labels, places, tagged = [], set(), 0, False
    seen = word = 0
    for end, (length, label, is_base) in phrases.iter(joined.decode("latin-1")):
        if not label:
            tagged = True
            continue
        places += 1
        labels.add(label)
        if is_base:
            start = end - length
            word += joined.count(b" ", seen, start) if start >= seen else -joined.count(b" ", start, seen)
            seen = start
            base.append((word, label))
    expressions, permitted = [], None
    if tagged:
        for found in _EXPRESSION.findall(text):
            expression = found.decode("utf-8", "replace").strip(" \t*/#-<>!")
            expression = leading_expression(expression) or expression  # a name that isn't known stands alone on its line
            if postfix := parse_expression(expression):
                ok, named = evaluate(postfix, allowed)
                permitted = ok if permitted is None else permitted and ok
                labels |= named
                places += 2
                expressions.append(expression)
    if permitted is None and labels:
        permitted = labels <= allowed
    at = [w for w, _ in base]
    return (
        len(words), len(base), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in base})),
        ",".join(sorted(labels)), 1 - 0.5**places, "; ".join(expressions) or None, permitted,
    )


def _scan(batches):
    phrases = automaton()
    for batch in batches:
        rows = []
        for _, _, data, offsets in T.pieces(batch.column("text")):
            whole = data.tobytes()
            rows += [scan(whole[a:b], phrases) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string(), pa.bool_()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the licences it names.

    n_words; n_base, first_word and last_word: how many notices of ``NOTICES`` stand in the text and the words
    (from 0) at which the first and the last begin; base_labels: their labels; labels: those, further
    notices and tagged expressions; score: 0 without any sign, nearer to 1 with each; expression: the tagged
    expressions; permitted: whether the allowed licences satisfy them, or cover all notices.

    Words are runs of ASCII letters, digits and all non-ASCII characters.  Null and empty texts have no words and
    no labels (empty strings).  An expression ends where other text or the next tag begins; a tag without one
    adds nothing.  Texts of any length are searched whole.  Repeated rows get equal results; an empty table gives none.
    """
    T.limit_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, _COLUMNS
    )


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
