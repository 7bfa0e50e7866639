"""Find licence notices and identifier tags in texts, and judge how freely each text may be used."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import plain_texts

#: Words that stand in a notice, and the label they give.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MORE_NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: Words of the tag that comes before a licence expression.
TAG = "spdx license identifier"
#: How freely a text under each label may be used: 1 for almost any use, 0 for none.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0, "cc-by": 0.9,
    "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1,
    "reserved": 0.0,
    "0bsd": 1.0, "blueoak": 1.0, "bsl": 1.0, "hpnd": 1.0, "icu": 1.0, "libpng": 1.0, "ncsa": 1.0, "pddl": 1.0,
    "postgresql": 1.0, "unicode-3": 1.0, "unicode-dfs": 1.0, "unlicense": 1.0, "upl": 1.0, "w3c": 1.0, "wtfpl": 1.0,
    "x11": 1.0, "zlib": 1.0, "afl": 0.9, "artistic": 0.9, "cecill-b": 0.9, "ecl": 0.9, "ms-pl": 0.9, "odc-by": 0.9,
    "openssl": 0.9, "php-3": 0.9, "psf": 0.9, "python-2": 0.9, "ofl": 0.8, "cddl": 0.6, "cecill-c": 0.6, "cpl": 0.6,
    "ms-rl": 0.6, "eupl": 0.5, "odbl": 0.5, "osl": 0.5, "cecill": 0.4, "gfdl": 0.4, "busl": 0.1, "sspl": 0.1,
}
UNKNOWN, WITH_EXCEPTION = 0.0, 0.6

_KEPT = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
_TAG = re.compile(r"SPDX[-\s]+License[-\s]+Identifier\s*:?[ \t]*", re.IGNORECASE)
_LINE = re.compile(r"[^\r\n]*")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][\w.+-]*")
_RANK = {"OR": 1, "AND": 2, "WITH": 3}


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier such as ``Apache-2.0``: the longest known one that it begins with.

    Other names are licences only if they look like one, with a version or a ``LicenseRef-``; they are their own label.
    """
    name = identifier.lower()
    known = max((k for k in FREEDOM if name == k or re.match(re.escape(k) + r"[-+.\d]", name)), key=len, default=None)
    return known or (name if re.match(r"licenseref-.|.*-v?\d", name) else None)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Freedom under a licence expression, and the labels in it.

    Of alternatives the freest counts, of joint conditions the strictest; an exception loosens its licence.  Two
    stacks, for values and operators, keep the order of precedence.  Reading stops at a word that is no licence, or where
    the text no longer continues an expression; an expression without a licence gives no labels.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        sign = waiting.pop()
        if sign != "(" and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"OR": max(left, right), "AND": min(left, right), "WITH": max(left, WITH_EXCEPTION)}[sign])

    operand = True  # whether a licence, not an operator, comes next
    for token in map(re.Match.group, _TOKEN.finditer(expression)):
        sign = token.upper()
        if operand and token == "(":
            waiting.append(token)
        elif operand and sign not in _RANK and token != ")":
            if not (waiting and waiting[-1] == "WITH"):
                label = label_of(token.rstrip("."))
                if label is None:
                    break
                labels.add(label)
                values.append(FREEDOM.get(label, UNKNOWN))
            else:
                values.append(UNKNOWN)  # the exception's name
            operand = False
        elif not operand and sign in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[sign]:
                apply()
            waiting.append(sign)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting:
        apply()
    return (values[0] if values else UNKNOWN), labels


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | {TAG: None}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def expressions(text: str) -> Iterator[str]:
    """What follows each identifier tag, up to the end of its line or the next tag."""
    tags = list(_TAG.finditer(text))
    for tag, after in zip(tags, [t.start() for t in tags[1:]] + [len(text)]):
        yield _LINE.match(text, tag.end(), after)[0]


def scan(text: str) -> dict:
    """Everything that ``scan_licenses`` adds for one text."""
    words = text.encode().translate(_KEPT).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, freedom, places, spans = set(), set(), [], [], []
    at, passed, tagged = 0, 0, False
    for end, (phrase, label) in _automaton().iter(line):
        if label is None:
            tagged = True
            continue
        spans.append((end - len(phrase), -end, label))
        if phrase in NOTICES:
            base.add(label)
            passed += line.count(" ", at, end)  # each word so far has a space before it
            at = end
            places.append(passed - 1 - phrase.count(" "))
    reach = 0
    for _, end, label in sorted(spans):
        if -end > reach:  # a notice within a longer one, as in "lesser general public license", doesn't count
            reach = -end
            labels.add(label)
            freedom.append(FREEDOM[label])
    labels |= base
    for expression in expressions(text) if tagged else ():
        value, named = evaluate(expression)
        if named:
            freedom.append(value)
            labels |= named
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": min(freedom, default=UNKNOWN)}


ADDED = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         "score double")


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                       ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                       ("score", pa.float64())])
    for batch in batches:
        rows = [scan(t.as_py()) for t in plain_texts(batch.column(1))]
        found = pa.RecordBatch.from_pylist(rows, schema=kinds)
        yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *kinds.names])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every text: one row ``id``, then ``n_words``, ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score``.

    Words are runs of letters and digits, A-Z read as a-z.  ``n_base`` counts the places of the three basic notices,
    ``first_word`` and ``last_word`` are where the first and the last begin.  ``labels`` also has those of further
    notices and of tagged licence expressions.  ``score`` is the freedom that all findings leave together, and 0
    where there is none: nobody has permitted anything.  A null text is empty.  Repeated rows give repeated results;
    further columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_run, f"id long, {ADDED}")
